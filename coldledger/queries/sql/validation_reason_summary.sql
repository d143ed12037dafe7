SELECT feed, severity, reason, count(*) AS row_count, count(DISTINCT file_path) AS file_count,
       min(partition_date) AS first_partition, max(partition_date) AS last_partition,
       count(*) / any_value(feed_rows) AS row_share
FROM (
    SELECT *, if(errors = '', 'WARNING', 'ERROR') AS severity,
           unnest(string_split(if(errors = '', issues, errors), ',')) AS reason
    FROM (SELECT * EXCLUDE payload, count(*) OVER (PARTITION BY feed) AS feed_rows FROM checked_rows)
)
WHERE reason <> ''
GROUP BY feed, severity, reason
