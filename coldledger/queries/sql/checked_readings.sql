-- Every van reading as read, with its errors and issues.
WITH landed AS (
    SELECT file_path, file_row, dt, struct_pack(*COLUMNS(* EXCLUDE (file_path, file_row, dt))) AS raw
    FROM reefer_telemetry
), typed AS (
    SELECT *,
           @text(device_id, vehicle_registration, telemetry_vendor, firmware_version, route_code,
                 warehouse_code, gateway_id, temp_unit),
           @number(temp_value, temp_c, temp_f, humidity_pct, battery_pct, gps_lat, gps_lon),
           @integer(door_open_flag),
           @instant(reading_ts),
           @cell(raw.temp_c) IS NOT NULL AS names_c,
           @cell(raw.temp_f) IS NOT NULL AS names_f
    FROM landed
), sourced AS (
    SELECT *, coalesce(@invalid(temp_value, temp_c, temp_f)) IS NOT NULL AS bad_temperature,
           len(list_distinct([temp_value, temp_c, temp_f])) > 1 AS sources_differ,
           CASE WHEN names_c THEN 'C' WHEN names_f THEN 'F' END AS named_unit
    FROM typed
), merged AS (
    SELECT * REPLACE (if(bad_temperature, NULL, coalesce(temp_value, temp_c, temp_f)) AS temp_value)
    FROM sourced
), judged AS (
    SELECT *, temp_unit AS stated_unit,
           [@missing(device_id, telemetry_vendor, firmware_version, warehouse_code, gateway_id,
                     reading_ts),
            @invalid(reading_ts, humidity_pct, door_open_flag, battery_pct, gps_lat, gps_lon),
            CASE WHEN bad_temperature THEN 'INVALID_TYPE:temp_value'
                 WHEN sources_differ THEN 'ALIAS_CONFLICT:temp_value' END,
            CASE WHEN names_c AND names_f OR named_unit <> temp_unit THEN 'UNIT_METADATA_CONFLICT' END,
            CASE WHEN telemetry_vendor NOT IN ('THERMLOG', 'COLDEYE')
                 THEN 'UNKNOWN_VALUE:telemetry_vendor' END,
            CASE WHEN temp_unit NOT IN ('C', 'F') THEN 'UNKNOWN_VALUE:temp_unit' END,
            CASE WHEN door_open_flag NOT IN (0, 1) THEN 'UNKNOWN_VALUE:door_open_flag' END,
            CASE WHEN humidity_pct NOT BETWEEN 0 AND 100 THEN 'OUT_OF_RANGE:humidity_pct' END,
            CASE WHEN battery_pct NOT BETWEEN 0 AND 100 THEN 'OUT_OF_RANGE:battery_pct' END,
            CASE WHEN abs(gps_lat) > 90 THEN 'OUT_OF_RANGE:gps_lat' END,
            CASE WHEN abs(gps_lon) > 180 THEN 'OUT_OF_RANGE:gps_lon' END] AS errors,
           [@missing(vehicle_registration, route_code, temp_value, temp_unit, humidity_pct,
                     door_open_flag, battery_pct, gps_lat, gps_lon),
            CASE WHEN temp_unit IS NULL AND named_unit IS NOT NULL THEN 'UNIT_FROM_COLUMN' END] AS issues
    FROM merged
)
SELECT * REPLACE (@joined(errors, issues), coalesce(stated_unit, named_unit) AS temp_unit)
FROM judged
