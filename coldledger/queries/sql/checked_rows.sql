-- The rows of all six feeds in one shape. The payload is JSON here, with -0.0 spelled as 0.0.
WITH stacked AS (
    SELECT 'pos_transactions' AS feed, 'pos' AS source_table, file_path, file_row,
           ingest_date AS partition_date, errors, issues, to_json(raw) AS payload,
           txn_id AS entity, NULL::TIMESTAMP AS instant, txn_line_no AS number
    FROM checked_lines
    UNION ALL
    SELECT 'reefer_telemetry', NULL, file_path, file_row, dt, errors, issues, to_json(raw),
           NULL, NULL, NULL
    FROM checked_readings
    UNION ALL
    SELECT 'wms_scan_events', 'wms', file_path, file_row, dt, errors, issues, to_json(raw),
           scan_id, NULL, NULL
    FROM checked_scans
    UNION ALL
    SELECT 'outlet_master', 'outlet', file_path, file_row, extract_date, errors, issues, to_json(raw),
           outlet_code, cdc_ts, cdc_seq
    FROM checked_outlet_changes
    UNION ALL
    SELECT 'product_master', 'product', file_path, file_row, extract_date, errors, issues,
           to_json(raw), sku_code, cdc_ts, cdc_seq
    FROM checked_product_changes
    UNION ALL
    SELECT 'sales_order_header', 'orders', file_path, file_row, extract_date, errors, issues,
           to_json(raw), order_number, cdc_ts, cdc_seq
    FROM checked_order_changes
)
SELECT * REPLACE (regexp_replace(payload::VARCHAR, '":-0\.0([,}])', '":0.0\1', 'g') AS payload),
       concat_ws('|', entity, instant::VARCHAR || '+00', number) AS business_key
FROM stacked
