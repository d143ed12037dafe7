-- The first copy of each accepted scan whose id has one payload.
SELECT * FROM checked_scans
WHERE errors = ''
WINDOW scan AS (PARTITION BY scan_id)
QUALIFY count(DISTINCT raw) OVER scan = 1
    AND row_number() OVER (scan ORDER BY file_path, file_row) = 1
