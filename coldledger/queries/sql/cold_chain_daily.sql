SELECT reading_date, warehouse_code, telemetry_vendor, count(*) AS readings,
       count(ninths) AS valid_readings, count(*) FILTER (ninths > 8 * 9) AS excursion_readings,
       count(*) FILTER (ninths < 2 * 9) AS below_band_readings,
       count(*) - count(stated_unit) AS inferred_unit_readings,
       count(*) FILTER (corrected_ts < reading_ts) AS corrected_clock_readings,
       count(*) - count(ninths) AS missing_temperature_readings
FROM staged_readings
GROUP BY ALL
