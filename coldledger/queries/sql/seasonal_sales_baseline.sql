WITH days AS (
    SELECT channel, warehouse_code, business_date, isodow(business_date) AS weekday,
           business_date - DATE '2025-12-01' AS x, sum(gross)::VARCHAR::DOUBLE AS sales
    FROM located_lines
    WHERE gross IS NOT NULL
    GROUP BY ALL
), weekdays AS (
    SELECT channel, warehouse_code, weekday, count(*) AS n, avg(x) AS mean_x, avg(sales) AS level,
           regr_sxy(sales, x) AS sxy, regr_sxx(sales, x) AS sxx
    FROM days
    WHERE x < 0
    GROUP BY ALL
    HAVING count(*) >= 2
), fits AS (
    SELECT *, sum(sxy) OVER series / sum(sxx) OVER series AS slope, sum(n) OVER series AS fitted
    FROM weekdays
    WINDOW series AS (PARTITION BY channel, warehouse_code)
    QUALIFY count(*) OVER series = 7
)
SELECT channel, warehouse_code, business_date, sales, level + slope * (x - mean_x) AS expected_sales,
       fitted::BIGINT AS training_days
FROM days JOIN fits USING (channel, warehouse_code, weekday)
WHERE x >= 0
