SELECT source_table, business_key, count(*) AS raw_rows,
       count(DISTINCT payload) AS distinct_payloads, min(file_path) AS sample_source_file
FROM checked_rows
WHERE errors = '' AND source_table IS NOT NULL
GROUP BY ALL
HAVING distinct_payloads > 1
