SELECT feed, entity, cdc_ts, cdc_seq, cdc_op, extract_date, file_path, file_row
FROM (
    SELECT 'outlet_master' AS feed, outlet_code AS entity, * EXCLUDE raw FROM staged_outlet_changes
    UNION ALL BY NAME
    SELECT 'product_master' AS feed, sku_code AS entity, * EXCLUDE raw FROM staged_product_changes
    UNION ALL BY NAME
    SELECT 'sales_order_header' AS feed, order_number AS entity, * EXCLUDE raw
    FROM staged_order_changes
)
