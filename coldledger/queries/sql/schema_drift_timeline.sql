WITH used AS (
    SELECT * FROM landed_files JOIN feed_columns USING (feed) WHERE column_names IS NOT NULL
), spans AS (
    SELECT feed, column_name, min(partition_date) AS first_partition,
           max(partition_date) AS last_partition, count(*) AS files_with,
           column_name NOT IN any_value(known) AS is_extra
    FROM (SELECT *, unnest(list_distinct(column_names)) AS column_name FROM used)
    GROUP BY feed, column_name
)
SELECT * EXCLUDE is_extra,
       (SELECT count(*) FROM used
        WHERE used.feed = spans.feed AND partition_date BETWEEN first_partition AND last_partition
       ) - files_with AS files_without,
       is_extra
FROM spans
