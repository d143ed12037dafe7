SELECT scan_id, warehouse_code, event_type, order_number, sku_code, @double(qty_cases), dock_door,
       event_ts, dt, file_path, file_row
FROM staged_scans
