SELECT make_date(year(reading_date), month(reading_date), 1) AS month, telemetry_vendor,
       count(*) AS readings, count(ninths) AS valid_readings,
       count(*) FILTER (ninths > 8 * 9) AS excursion_readings,
       round(10000 * excursion_readings / nullif(valid_readings, 0)) / 100 AS excursion_rate_pct,
       count(*) FILTER (ninths < 2 * 9) AS below_band_readings,
       count(*) - count(ninths) AS missing_temperature_readings,
       count(*) - count(stated_unit) AS inferred_unit_readings,
       count(*) FILTER (corrected_ts < reading_ts) AS corrected_clock_readings
FROM staged_readings
WHERE @in_default_period(reading_date)
GROUP BY month, telemetry_vendor
