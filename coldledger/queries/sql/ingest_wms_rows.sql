SELECT file_path, file_row, dt, scan_id, warehouse_code, event_type, order_number, sku_code,
       @double(qty_cases), dock_door, event_ts, errors = '' AS accepted, errors, issues
FROM checked_scans
