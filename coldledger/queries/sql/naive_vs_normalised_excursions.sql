SELECT telemetry_vendor, resolved_unit, unit_resolution_method, count(*) AS valid_readings,
       count(*) FILTER (temp_value > 8) AS naive_excursions,
       count(*) FILTER (is_excursion) AS normalised_excursions,
       count(*) FILTER (temp_value > 8 AND NOT is_excursion) AS false_alarms,
       round(10000 * naive_excursions / valid_readings) / 100 AS naive_rate_pct,
       round(10000 * normalised_excursions / valid_readings) / 100 AS normalised_rate_pct
FROM telemetry_fact
WHERE temp_value IS NOT NULL
GROUP BY telemetry_vendor, resolved_unit, unit_resolution_method
