-- The first copy of each accepted outlet change whose key has one payload.
SELECT * FROM checked_outlet_changes
WHERE errors = ''
WINDOW change AS (PARTITION BY outlet_code, cdc_ts, cdc_seq)
QUALIFY count(DISTINCT raw) OVER change = 1
    AND row_number() OVER (change ORDER BY file_path, file_row) = 1
