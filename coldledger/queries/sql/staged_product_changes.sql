-- The first copy of each accepted product change whose key has one payload.
SELECT * FROM checked_product_changes
WHERE errors = ''
WINDOW change AS (PARTITION BY sku_code, cdc_ts, cdc_seq)
QUALIFY count(DISTINCT raw) OVER change = 1
    AND row_number() OVER (change ORDER BY file_path, file_row) = 1
