-- The first copy of each accepted reading, with its true time and nine times its Celsius value.
SELECT *,
       coalesce(temp_unit, if(telemetry_vendor = 'COLDEYE', 'F', 'C')) AS resolved_unit,
       if(resolved_unit = 'C', temp_value * 9, temp_value * 5 - 160) AS ninths,
       if(resolved_unit = 'C', temp_value::VARCHAR::DOUBLE, ninths::VARCHAR::DOUBLE / 9) AS celsius,
       if(firmware_version = '2.1.4', reading_ts - INTERVAL 7 HOUR, reading_ts) AS corrected_ts,
       corrected_ts::DATE AS reading_date
FROM checked_readings
WHERE errors = ''
QUALIFY row_number() OVER (PARTITION BY raw ORDER BY file_path, file_row) = 1
