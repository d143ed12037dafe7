WITH cells AS (
    SELECT feed, business_key, unnest(json_keys(payload)) AS column_name,
           unnest(json_extract(payload, '$.*'))::VARCHAR AS spelling
    FROM checked_rows SEMI JOIN key_conflict_report USING (source_table, business_key)
    WHERE errors = ''
), causes AS (
    SELECT feed, column_name, count(*) OVER (PARTITION BY feed, business_key) AS differing_columns
    FROM cells
    GROUP BY feed, business_key, column_name
    HAVING count(DISTINCT coalesce(spelling, 'null')) > 1
)
SELECT feed, column_name, count(*) AS conflicting_keys,
       count(*) FILTER (differing_columns = 1) AS sole_cause_keys
FROM causes
GROUP BY ALL
