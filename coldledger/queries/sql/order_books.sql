-- The live orders as known at the end of each month of the calendar or of the extracts.
WITH ends AS (
    SELECT last_day(calendar_date) AS as_of FROM fiscal_calendar
    UNION
    SELECT last_day(extract_date) FROM sales_order_header
), undisputed AS (
    SELECT DISTINCT as_of, order_number, cdc_ts, cdc_seq, cdc_op, source_system, order_status,
           order_value_gross, comparable_order_value_inr
    FROM checked_order_changes JOIN ends ON extract_date <= as_of
    WHERE errors = ''
    QUALIFY count(DISTINCT raw) OVER (PARTITION BY as_of, order_number, cdc_ts, cdc_seq) = 1
)
SELECT * FROM undisputed
WINDOW known AS (PARTITION BY as_of, order_number)
QUALIFY (cdc_ts, cdc_seq) = max((cdc_ts, cdc_seq)) OVER known
    AND (max(cdc_seq) FILTER (cdc_op = 'D') OVER known >= cdc_seq) IS NOT TRUE
