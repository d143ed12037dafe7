WITH RECURSIVE clipping AS (
    SELECT outlet_code, count(*) AS observed_days, list(sales ORDER BY sales) AS kept,
           0::BIGINT AS rounds
    FROM outlet_days
    GROUP BY outlet_code
    UNION ALL
    SELECT outlet_code, observed_days, inliers, rounds + 1
    FROM (
        SELECT *, [x FOR x IN kept IF abs(x - list_avg(kept)) <= 3 * list_stddev_samp(kept)] AS inliers
        FROM clipping
        WHERE list_min(kept) < list_max(kept)
    )
    WHERE len(inliers) < len(kept)
)
SELECT outlet_code, observed_days, len(kept) AS kept_days, rounds, list_avg(kept) AS baseline_mean,
       list_stddev_samp(kept) AS baseline_stddev
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY outlet_code)
