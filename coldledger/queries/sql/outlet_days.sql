-- Each outlet's gross per business date, where it has one.
SELECT outlet_code, business_date, sum(gross)::VARCHAR::DOUBLE AS sales
FROM staged_lines
WHERE gross IS NOT NULL
GROUP BY ALL
