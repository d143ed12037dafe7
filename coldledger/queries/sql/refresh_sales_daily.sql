WITH early_lines AS (
    SELECT DISTINCT txn_id, txn_line_no, outlet_code, event_ts, business_date, channel, gross
    FROM checked_lines
    WHERE errors = '' AND ingest_date < DATE '2025-12-01'
    QUALIFY count(DISTINCT raw) OVER (PARTITION BY txn_id, txn_line_no) = 1
), both_states AS (
    SELECT true AS early, business_date, line.channel, gross,
           coalesce(if(cdc_op <> 'D', warehouse_code, NULL), 'UNKNOWN') AS warehouse_code
    FROM early_lines AS line
    ASOF LEFT JOIN outlet_versions AS outlet
        ON outlet.outlet_code = line.outlet_code AND cdc_ts <= event_ts
    UNION ALL
    SELECT false, business_date, channel, gross, warehouse_code FROM located_lines
)
SELECT business_date, channel, warehouse_code, count(*) FILTER (early) AS lines_before,
       count(*) FILTER (NOT early) AS lines_after,
       (sum(gross) FILTER (early))::VARCHAR::DOUBLE AS gross_before,
       (sum(gross) FILTER (NOT early))::VARCHAR::DOUBLE AS gross_after,
       CASE WHEN lines_before = 0 THEN 'ADDED'
            WHEN lines_after = 0 THEN 'REMOVED'
            WHEN lines_before <> lines_after OR gross_before IS DISTINCT FROM gross_after
                THEN 'RESTATED'
            ELSE 'UNCHANGED' END AS change_type
FROM both_states
GROUP BY business_date, channel, warehouse_code
