-- Each device's highest temperature per true time, beside its neighbours in time.
SELECT *, lag(celsius) OVER timeline AS celsius_before, lead(celsius) OVER timeline AS celsius_after,
       lag(corrected_ts) OVER timeline AS time_before, lead(corrected_ts) OVER timeline AS time_after
FROM (
    SELECT device_id, corrected_ts, max(celsius) AS celsius
    FROM staged_readings
    WHERE celsius IS NOT NULL
    GROUP BY ALL
)
WINDOW timeline AS (PARTITION BY device_id ORDER BY corrected_ts)
