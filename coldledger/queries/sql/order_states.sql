-- Each order's latest change, and the position of its last delete.
SELECT *, max(cdc_seq) FILTER (cdc_op = 'D') OVER changes AS deletion_seq,
       cdc_op = 'D' OR (deletion_seq >= cdc_seq) IS TRUE AS is_deleted
FROM staged_order_changes
WINDOW changes AS (PARTITION BY order_number)
QUALIFY (cdc_ts, cdc_seq) = max((cdc_ts, cdc_seq)) OVER changes
