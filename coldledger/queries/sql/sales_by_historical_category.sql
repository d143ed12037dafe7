WITH products AS (
    SELECT sku_code, cdc_ts, last(if(cdc_op = 'D', NULL, category) ORDER BY cdc_seq) AS category
    FROM staged_product_changes
    GROUP BY ALL
)
SELECT fiscal_year, fiscal_month_no, coalesce(category, 'UNKNOWN') AS category,
       count(*) AS sales_lines, sum(gross)::VARCHAR::DOUBLE AS gross_sales_inr,
       sum(eaches)::VARCHAR::DOUBLE AS units_eaches, count(eaches) AS units_eligible_lines
FROM staged_lines AS line
JOIN line_units USING (txn_id, txn_line_no)
ASOF LEFT JOIN products ON products.sku_code = line.sku_code AND cdc_ts <= event_ts
LEFT JOIN fiscal_calendar ON calendar_date = business_date
GROUP BY ALL
