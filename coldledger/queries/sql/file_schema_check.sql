WITH readable AS (
    SELECT * REPLACE (list_distinct(column_names) AS column_names),
           CASE WHEN feed <> 'pos_transactions' THEN 'v1'
                WHEN partition_date < DATE '2025-10-01' THEN 'pos-v1'
                ELSE 'pos-v2' END AS schema_version
    FROM landed_files JOIN feed_columns USING (feed)
    WHERE column_names IS NOT NULL AND footer_rows IS NOT NULL
), compared AS (
    SELECT *,
           [name FOR name IN required IF name NOT IN column_names] || [
               CASE WHEN schema_version = 'pos-v1' AND 'qty' NOT IN column_names THEN 'qty' END,
               CASE WHEN schema_version = 'pos-v2' AND 'quantity_units' NOT IN column_names
                    THEN 'quantity_units' END,
               CASE WHEN feed = 'pos_transactions'
                     AND NOT list_has_any(column_names, ['qty', 'quantity_units'])
                    THEN 'quantity' END,
               CASE WHEN feed = 'reefer_telemetry'
                     AND NOT list_has_any(column_names, ['temp_value', 'temp_c', 'temp_f'])
                    THEN 'temp_value' END
           ] AS missing_columns,
           [name FOR name IN column_names IF name NOT IN known] AS extra_columns
    FROM readable
)
SELECT file_path, feed, partition_date, schema_version, @joined(missing_columns, extra_columns),
       len(list_distinct(compared.missing_columns)) = 0 AS schema_ok
FROM compared
