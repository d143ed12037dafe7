SELECT feed, file_path, count(*) AS landed_rows, count(*) FILTER (origin <> file_path) AS resent_rows,
       min(origin) AS first_origin, bool_and(origin <> file_path) AS wholly_resent
FROM (SELECT *, min(file_path) OVER (PARTITION BY feed, payload) AS origin FROM checked_rows)
GROUP BY ALL
HAVING resent_rows > 0
