WITH fates AS (
    SELECT feed, partition_date,
           CASE WHEN errors <> '' THEN 'rejected'
                WHEN row_number() OVER (PARTITION BY feed, payload ORDER BY file_path, file_row) > 1
                    THEN 'duplicate'
                WHEN source_table IS NOT NULL
                 AND count(DISTINCT payload) OVER (PARTITION BY feed, business_key, errors) > 1
                    THEN 'conflict'
                ELSE 'staged' END AS fate
    FROM checked_rows
)
SELECT feed, partition_date, count(*) AS landed_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       count(*) FILTER (fate = 'conflict') AS conflict_rows,
       count(*) FILTER (fate = 'staged') AS staged_rows
FROM fates
GROUP BY ALL
