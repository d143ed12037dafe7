WITH declared AS (
    SELECT feed, partition_name, sum(file_count)::BIGINT AS expected_files,
           sum(row_count)::BIGINT AS expected_rows, sum(byte_count)::BIGINT AS expected_bytes
    FROM expected_partitions
    GROUP BY ALL
), landed AS (
    SELECT file_audit.*, format('{}={}', partition_column, partition_date) AS partition_name
    FROM file_audit JOIN feed_columns USING (feed)
), due AS (
    SELECT feed, format('{}={}', partition_column,
                        unnest((SELECT list(calendar_date) FROM fiscal_calendar))) AS partition_name
    FROM feed_columns
    WHERE partition_column <> 'extract_date'
), totals AS (
    SELECT feed, partition_name, expected_files, expected_rows, expected_bytes,
           count(file_path) AS observed_files,
           coalesce(sum(observed_rows), 0)::BIGINT AS observed_rows,
           coalesce(sum(accepted_rows), 0)::BIGINT AS accepted_rows,
           coalesce(sum(rejected_rows), 0)::BIGINT AS rejected_rows,
           sum(byte_count)::BIGINT AS observed_bytes, count(reject_reason) AS unreadable_files
    FROM declared
    FULL JOIN due USING (feed, partition_name)
    FULL JOIN landed USING (feed, partition_name)
    GROUP BY ALL
)
SELECT *, CASE WHEN observed_files = 0 THEN 'MISSING_PARTITION'
               WHEN unreadable_files <> 0 THEN 'UNREADABLE_FILE'
               WHEN expected_files IS NULL THEN 'NO_MANIFEST'
               WHEN [expected_files, expected_rows, expected_bytes]
                    <> [observed_files, observed_rows, observed_bytes] THEN 'MANIFEST_MISMATCH'
               WHEN accepted_rows < observed_rows THEN 'ROW_REJECTIONS'
               ELSE 'COMPLETE' END AS completeness_status
FROM totals
