SELECT feed, file_path, file_row, extract_date, entity, cdc_op, cdc_ts, cdc_seq,
       errors = '' AS accepted, errors, issues
FROM (
    SELECT 'outlet_master' AS feed, outlet_code AS entity, * EXCLUDE raw FROM checked_outlet_changes
    UNION ALL BY NAME
    SELECT 'product_master' AS feed, sku_code AS entity, * EXCLUDE raw FROM checked_product_changes
    UNION ALL BY NAME
    SELECT 'sales_order_header' AS feed, order_number AS entity, * EXCLUDE raw
    FROM checked_order_changes
)
