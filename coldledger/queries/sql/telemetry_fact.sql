SELECT file_path, file_row, device_id, warehouse_code, gateway_id, telemetry_vendor,
       @double(temp_value), resolved_unit,
       CASE WHEN stated_unit IS NOT NULL THEN 'EXPLICIT'
            WHEN named_unit IS NOT NULL THEN 'COLUMN'
            ELSE 'VENDOR_CONVENTION' END AS unit_resolution_method,
       celsius AS temperature_c, corrected_ts, reading_date, ninths > 8 * 9 AS is_excursion,
       ninths < 2 * 9 AS is_below_band
FROM staged_readings
