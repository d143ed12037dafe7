SELECT channel, window_days::BIGINT AS window_days, sigmas, count(z_score) AS tested_days,
       count(*) FILTER (z_score > sigmas) AS spike_days,
       count(*) FILTER (z_score < -sigmas) AS dip_days,
       count(*) FILTER (abs(z_score) > sigmas) / nullif(count(z_score), 0) AS flag_rate
FROM (SELECT *, unnest([2, 3, 4])::BIGINT AS sigmas FROM channel_baselines)
GROUP BY ALL
