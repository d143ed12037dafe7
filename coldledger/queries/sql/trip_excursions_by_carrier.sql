WITH moments AS (
    SELECT device_id, corrected_ts, max(celsius) AS celsius,
           lag(corrected_ts) OVER (PARTITION BY device_id ORDER BY corrected_ts) AS time_before
    FROM staged_readings
    GROUP BY device_id, corrected_ts
), trips AS (
    SELECT device_id, departure, max(celsius) AS peak
    FROM (
        SELECT *, max(if(time_before + INTERVAL 1 HOUR >= corrected_ts, NULL, corrected_ts))
                  OVER (PARTITION BY device_id ORDER BY corrected_ts) AS departure
        FROM moments
    )
    GROUP BY ALL
)
SELECT date_trunc('month', departure)::DATE AS month, 'UNKNOWN' AS carrier, count(*) AS inferred_trips,
       count(peak) AS measured_trips, count(*) FILTER (peak > 8) AS breached_trips,
       round(10000 * breached_trips / nullif(measured_trips, 0)) / 100 AS breached_trip_pct
FROM trips
GROUP BY month
