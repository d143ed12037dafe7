SELECT *, (sales - baseline_mean) / baseline_stddev AS z_score
FROM (
    SELECT today.*, count(*) AS baseline_days, avg(past.sales) AS baseline_mean,
           stddev_samp(past.sales) AS baseline_stddev
    FROM outlet_days AS today
    JOIN outlet_days AS past ON past.outlet_code = today.outlet_code
        AND today.business_date - past.business_date BETWEEN 1 AND 28
    GROUP BY ALL
    HAVING count(*) >= 14 AND min(past.sales) < max(past.sales)
)
WHERE abs(z_score) > 3
