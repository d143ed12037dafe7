SELECT channel, lag_days, count(*) AS sales_lines, sum(gross)::VARCHAR::DOUBLE AS gross_sales_inr,
       any_value(share) AS cumulative_line_share
FROM (
    SELECT channel, gross, ingest_date - business_date AS lag_days,
           cume_dist() OVER (PARTITION BY channel ORDER BY ingest_date - business_date) AS share
    FROM staged_lines
)
GROUP BY ALL
