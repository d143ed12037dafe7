-- The first copy of each accepted order change whose key has one payload.
SELECT * FROM checked_order_changes
WHERE errors = ''
WINDOW change AS (PARTITION BY order_number, cdc_ts, cdc_seq)
QUALIFY count(DISTINCT raw) OVER change = 1
    AND row_number() OVER (change ORDER BY file_path, file_row) = 1
