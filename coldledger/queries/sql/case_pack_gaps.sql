WITH factors AS (SELECT sku_code, @number(eaches_per_case) FROM uom_conversion AS raw)
SELECT *, cases_sold * (case_pack - coalesce(eaches_per_case, 0)) AS eaches_at_stake
FROM (
    SELECT sku_code, count(*) AS case_lines, sum(quantity)::VARCHAR::DOUBLE AS cases_sold,
           @double(eaches_per_case), case_pack
    FROM staged_lines LEFT JOIN factors USING (sku_code) LEFT JOIN current_products USING (sku_code)
    WHERE uom = 'CS' AND quantity IS NOT NULL
    GROUP BY ALL
)
WHERE eaches_per_case IS NULL OR eaches_per_case <> case_pack
