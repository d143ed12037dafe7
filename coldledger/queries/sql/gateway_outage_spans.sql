SELECT gateway_id, min(missing_date) AS first_date, max(missing_date) AS last_date,
       count(*) AS gap_days, count(*) FILTER (gap_status = 'GATEWAY_SILENCE') AS confirmed_days,
       confirmed_days = gap_days AS fully_confirmed
FROM (
    SELECT *, missing_date - row_number() OVER (PARTITION BY gateway_id ORDER BY missing_date)::INTEGER
              AS outage
    FROM gateway_gaps
)
GROUP BY gateway_id, outage
