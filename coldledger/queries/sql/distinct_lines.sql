-- The first copy of each accepted till payload.
SELECT * FROM checked_lines
WHERE errors = ''
QUALIFY row_number() OVER (PARTITION BY raw ORDER BY file_path, file_row) = 1
