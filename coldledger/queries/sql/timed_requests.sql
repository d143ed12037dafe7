WITH requested AS (
    SELECT request_no::BIGINT AS request_no, channel, gross_sales_inr
    FROM sales_fact JOIN (VALUES (3), (4)) AS requests(request_no)
        ON request_no = 3 OR (channel = 'MT' AND warehouse_code = 'DC-01')
    WHERE @in_default_period(business_date)
)
SELECT request_no, 'OK' AS outcome, count(DISTINCT channel) AS returned_rows,
       count(*) AS sales_lines, sum(gross_sales_inr) AS gross_sales_inr
FROM requested
GROUP BY ALL
UNION ALL VALUES (1, 'PREVIEW', NULL, NULL, NULL), (2, 'TIMED_OUT', NULL, NULL, NULL)
