WITH batches AS (
    SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS as_of_before
    FROM (SELECT DISTINCT last_day(extract_date) AS as_of FROM sales_order_header)
), old AS (
    SELECT batches.as_of, order_number, cdc_ts, cdc_seq
    FROM order_books JOIN batches ON order_books.as_of = as_of_before
), compared AS (
    SELECT as_of, new.cdc_seq, comparable_order_value_inr,
           CASE WHEN old.cdc_seq IS NULL THEN 'inserted'
                WHEN new.cdc_seq IS NULL THEN 'removed'
                WHEN (old.cdc_ts, old.cdc_seq) <> (new.cdc_ts, new.cdc_seq) THEN 'updated' END AS fate
    FROM order_books AS new FULL JOIN old USING (as_of, order_number)
)
SELECT date_trunc('month', as_of)::DATE AS batch_month,
       count(*) FILTER (fate = 'inserted') AS inserted, count(*) FILTER (fate = 'updated') AS updated,
       count(*) FILTER (fate = 'removed') AS removed, count(cdc_seq) AS live_orders,
       fsum(comparable_order_value_inr) AS comparable_order_value_inr
FROM batches LEFT JOIN compared USING (as_of)
GROUP BY ALL
