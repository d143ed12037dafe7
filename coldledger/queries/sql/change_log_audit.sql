WITH ordered AS (
    SELECT *, cdc_ts < max(cdc_ts) OVER log AS backdated, lag(cdc_op) OVER log AS op_before
    FROM stage_erp_changes
    WINDOW log AS (PARTITION BY feed, entity ORDER BY cdc_seq, cdc_ts)
)
SELECT feed, entity, count(*) AS changes, count(*) - count(DISTINCT cdc_ts) AS tied_changes,
       count(*) FILTER (backdated) AS backdated_changes,
       count(*) FILTER (backdated AND cdc_op = 'D') AS stale_deletes,
       count(*) FILTER (op_before || cdc_op = 'DU') AS updates_after_delete,
       first(cdc_op ORDER BY cdc_seq, cdc_ts) <> 'I' AS starts_without_insert
FROM ordered
GROUP BY ALL
HAVING starts_without_insert OR tied_changes > 0 OR backdated_changes > 0 OR updates_after_delete > 0
