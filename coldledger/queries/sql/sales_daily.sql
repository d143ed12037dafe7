SELECT business_date, channel, warehouse_code, sum(gross)::VARCHAR::DOUBLE AS gross_sales_inr,
       sum(net)::VARCHAR::DOUBLE AS net_sales_inr, sum(eaches)::VARCHAR::DOUBLE AS units_eaches,
       count(*) AS sales_lines, count(gross) AS revenue_eligible_lines,
       count(eaches) AS units_eligible_lines,
       count_if(ingest_date > business_date)::BIGINT AS late_lines,
       count(*) - count(uom) AS missing_uom_lines,
       count_if(unit_status = 'MISSING_CONVERSION')::BIGINT AS missing_conversion_lines,
       count_if(no_outlet)::BIGINT AS unmatched_outlet_lines
FROM located_lines JOIN line_units USING (txn_id, txn_line_no)
GROUP BY ALL
