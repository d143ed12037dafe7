SELECT channel, sum(gross)::VARCHAR::DOUBLE AS gross_sales_inr,
       sum(net)::VARCHAR::DOUBLE AS net_sales_inr, count(DISTINCT basket_id) AS basket_count,
       count(*) AS sales_lines, count(gross) AS revenue_eligible_lines,
       count_if(ingest_date > business_date)::BIGINT AS late_lines,
       count_if(no_outlet)::BIGINT AS unmatched_outlet_lines
FROM located_lines
WHERE @in_default_period(business_date)
GROUP BY ALL
