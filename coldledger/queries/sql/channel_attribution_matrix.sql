SELECT date_trunc('month', business_date)::DATE AS month, line.channel AS captured_channel,
       outlet_channel AS historical_channel, coalesce(today.channel, 'UNKNOWN') AS current_channel,
       count(*) AS sales_lines, count(DISTINCT outlet_code) AS outlets,
       sum(gross)::VARCHAR::DOUBLE AS gross_sales_inr
FROM located_lines AS line LEFT JOIN active_outlets AS today USING (outlet_code)
GROUP BY ALL
