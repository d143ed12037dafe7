-- The outlet change that wins each instant, numbered in time order.
SELECT *, row_number() OVER (PARTITION BY outlet_code ORDER BY cdc_ts) AS version
FROM (
    SELECT * FROM staged_outlet_changes
    QUALIFY cdc_seq = max(cdc_seq) OVER (PARTITION BY outlet_code, cdc_ts)
)
