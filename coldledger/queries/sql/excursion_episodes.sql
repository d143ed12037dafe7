SELECT device_id, started_at, max(corrected_ts) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 60e6 AS duration_minutes, count(*) AS points,
       max(celsius) AS peak_c
FROM (
    SELECT *, max(if(celsius_before > 8 AND time_before + INTERVAL 1 HOUR >= corrected_ts,
                     NULL, corrected_ts)
              ) OVER (PARTITION BY device_id ORDER BY corrected_ts) AS started_at
    FROM device_points
    WHERE celsius > 8
)
GROUP BY device_id, started_at
