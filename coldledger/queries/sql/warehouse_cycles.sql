WITH boundaries AS (
    SELECT order_number, warehouse_code, business_date,
           ifnull(list(event_ts ORDER BY event_ts) FILTER (event_type = 'STAGE'), []) AS stages,
           ifnull(list(event_ts ORDER BY event_ts) FILTER (event_type = 'DISPATCH'), []) AS dispatches
    FROM staged_scans
    GROUP BY ALL
)
SELECT order_number, warehouse_code, business_date, stages[1] AS staged_at,
       dispatches[1] AS dispatched_at, len(stages) AS stage_scans, len(dispatches) AS dispatch_scans,
       CASE WHEN stage_scans * dispatch_scans = 0 THEN 'MISSING_BOUNDARY'
            WHEN stages[1] > dispatches[1] THEN 'NEGATIVE_DURATION'
            WHEN stage_scans * dispatch_scans = 1 THEN 'ELIGIBLE'
            ELSE 'AMBIGUOUS_BOUNDARY' END AS cycle_status,
       if(cycle_status = 'ELIGIBLE', epoch_us(dispatched_at) - epoch_us(staged_at), NULL) / 60e6
           AS cycle_minutes
FROM boundaries
