SELECT channel, sum(eaches)::VARCHAR::DOUBLE AS confirmed_units_eaches, count(*) AS sales_lines,
       count(eaches) AS units_eligible_lines,
       round(10000 * count(eaches) / count(*)) / 100 AS coverage_pct,
       count(*) - count(uom) AS missing_uom_lines,
       count_if(unit_status = 'MISSING_CONVERSION')::BIGINT AS missing_conversion_lines
FROM staged_lines JOIN line_units USING (txn_id, txn_line_no)
WHERE @in_default_period(business_date)
GROUP BY ALL
