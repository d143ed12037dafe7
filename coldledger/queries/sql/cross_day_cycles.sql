WITH boundaries AS (
    SELECT warehouse_code, list(event_ts) FILTER (event_type = 'STAGE') AS stages,
           list(event_ts) FILTER (event_type = 'DISPATCH') AS dispatches
    FROM staged_scans
    GROUP BY order_number, warehouse_code
), cycles AS (
    SELECT warehouse_code, stages[1]::DATE = dispatches[1]::DATE AS same_day,
           if(len(stages) = 1 AND len(dispatches) = 1 AND stages[1] <= dispatches[1],
              epoch_us(dispatches[1]) - epoch_us(stages[1]), NULL) AS micros
    FROM boundaries
)
SELECT warehouse_code, count(*) AS orders, count(micros) FILTER (same_day) AS same_day_cycles,
       count(micros) FILTER (NOT same_day) AS cross_day_cycles,
       median(micros) FILTER (same_day) / 60e6 AS same_day_median_minutes,
       median(micros) / 60e6 AS overall_median_minutes
FROM cycles
GROUP BY ALL
