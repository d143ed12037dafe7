SELECT file_path, file_row, dt, device_id, telemetry_vendor, firmware_version, warehouse_code,
       gateway_id, reading_ts, @double(temp_value), temp_unit, @double(humidity_pct), door_open_flag,
       @double(battery_pct), errors = '' AS accepted, errors, issues
FROM checked_readings
