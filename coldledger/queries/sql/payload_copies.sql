-- The payload fingerprints without their hashes, whose encoding is open.
SELECT feed, file_path, file_row, count(*) OVER alike AS copies,
       row_number() OVER (alike ORDER BY file_path, file_row) = 1 AS is_first
FROM checked_rows
WINDOW alike AS (PARTITION BY feed, payload)
