-- Each channel day against the 14, 28 and 56 days before it; z_score only where it can be tested.
WITH days AS (
    SELECT channel, business_date, sum(gross)::VARCHAR::DOUBLE AS sales, count(*) AS sales_lines,
           count_if(ingest_date > business_date)::BIGINT AS late_lines
    FROM staged_lines
    GROUP BY ALL
), compared AS (
    SELECT today.*, count(past.sales) AS baseline_days, avg(past.sales) AS baseline_mean,
           stddev_samp(past.sales) AS baseline_stddev, min(past.sales) < max(past.sales) AS varies
    FROM (SELECT *, unnest([14, 28, 56]) AS window_days FROM days) AS today
    LEFT JOIN days AS past ON past.channel = today.channel
        AND today.business_date - past.business_date BETWEEN 1 AND window_days
    GROUP BY ALL
)
SELECT *, if(varies AND 2 * baseline_days >= window_days,
             (sales - baseline_mean) / baseline_stddev, NULL) AS z_score
FROM compared
