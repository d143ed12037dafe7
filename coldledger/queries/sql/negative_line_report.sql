SELECT outlet_code, date_trunc('month', business_date)::DATE AS month, count(*) AS sales_lines,
       sum(gross)::VARCHAR::DOUBLE AS gross_sales_inr, count(*) FILTER (returned) AS return_lines,
       (sum(gross) FILTER (returned))::VARCHAR::DOUBLE AS returned_gross_inr,
       count(*) FILTER (flagged AND NOT returned) AS unexplained_lines,
       (sum(gross) FILTER (flagged AND NOT returned))::VARCHAR::DOUBLE AS unexplained_gross_inr,
       round(10000 * return_lines / sales_lines) / 100 AS return_line_pct
FROM (
    SELECT *, contains(issues, 'NEGATIVE_REVIEW') AS flagged,
           contains(issues, 'NEGATIVE_REVIEW:quantity')
               AND NOT contains(issues, 'NEGATIVE_REVIEW:unit_price') AS returned
    FROM staged_lines
)
GROUP BY outlet_code, month
HAVING bool_or(flagged)
