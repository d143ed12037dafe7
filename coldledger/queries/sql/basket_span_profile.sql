SELECT days, channels, count(*) AS baskets, sum(lines)::BIGINT AS sales_lines,
       sum(counted - 1)::BIGINT AS overcount
FROM (
    SELECT count(DISTINCT business_date) AS days, count(DISTINCT channel) AS channels,
           count(DISTINCT (business_date, channel)) AS counted, count(*) AS lines
    FROM staged_lines
    WHERE basket_id IS NOT NULL
    GROUP BY basket_id
)
GROUP BY ALL
