WITH counted AS (
    SELECT feed, file_path, count(*) AS found, count(*) FILTER (errors = '') AS valid
    FROM checked_rows
    GROUP BY ALL
), judged AS (
    SELECT listed.*, schema_version, extra_columns,
           coalesce(found, 0) AS found_rows, coalesce(valid, 0) AS valid_rows,
           CASE WHEN schema_ok IS NULL THEN 'UNREADABLE'
                WHEN NOT schema_ok THEN 'MISSING_COLUMNS'
                WHEN found_rows <> footer_rows THEN 'ROW_COUNT_MISMATCH' END AS reject_reason,
           (reject_reason IS NULL)::BIGINT AS counts
    FROM landed_files AS listed
    JOIN feed_columns USING (feed)
    LEFT JOIN file_schema_check USING (feed, file_path)
    LEFT JOIN counted USING (feed, file_path)
)
SELECT file_path, feed, partition_date, if(counts = 1, 'OK', 'REJECTED_FILE') AS status, reject_reason,
       counts * found_rows AS observed_rows, counts * valid_rows AS accepted_rows,
       counts * (found_rows - valid_rows) AS rejected_rows, byte_count,
       coalesce(schema_version, 'unknown') AS schema_version,
       coalesce(extra_columns, '') AS extra_columns
FROM judged
