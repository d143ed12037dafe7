-- Every warehouse scan as read, with its errors and issues.
WITH landed AS (
    SELECT file_path, file_row, dt, struct_pack(*COLUMNS(* EXCLUDE (file_path, file_row, dt))) AS raw
    FROM wms_scan_events
), typed AS (
    SELECT *,
           @text(scan_id, warehouse_code, event_type, order_number, sku_code, batch_id, pallet_id,
                 operator_id, handheld_device),
           @number(qty_cases), @integer(dock_door), @local_time(event_ts)
    FROM landed
), judged AS (
    SELECT *,
           [@missing(scan_id, warehouse_code, event_type, order_number, sku_code, event_ts),
            @invalid(qty_cases, dock_door, event_ts),
            CASE WHEN event_type NOT IN ('RECEIVE', 'PUTAWAY', 'PICK', 'PACK', 'STAGE', 'DISPATCH')
                 THEN 'UNKNOWN_VALUE:event_type' END] AS errors,
           [@missing(batch_id, qty_cases, pallet_id, dock_door, operator_id, handheld_device),
            @negative(qty_cases)] AS issues
    FROM typed
)
SELECT * REPLACE (@joined(errors, issues)), event_ts::DATE AS business_date
FROM judged
