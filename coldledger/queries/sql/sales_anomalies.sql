SELECT business_date, channel, sales, baseline_days, baseline_mean, baseline_stddev, z_score,
       'ADVISORY_3_SIGMA' AS rule
FROM channel_baselines
WHERE window_days = 28 AND abs(z_score) > 3
