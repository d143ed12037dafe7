SELECT order_number,
       CASE WHEN is_deleted IS NULL THEN 'UNKNOWN_ORDER'
            WHEN is_deleted THEN if(dispatch_scans > 0, 'DELETED_BUT_DISPATCHED', 'DELETED')
            WHEN dispatch_scans > 0 THEN 'DISPATCHED'
            WHEN scans > 0 THEN 'NOT_DISPATCHED'
            ELSE 'NOT_SCANNED' END AS match_status,
       order_status, comparable_order_value_inr, scans, dispatch_scans, first_dispatch_date
FROM (
    SELECT order_number, is_deleted, order_status, comparable_order_value_inr,
           count(scan_id) AS scans, count(*) FILTER (event_type = 'DISPATCH') AS dispatch_scans,
           min(business_date) FILTER (event_type = 'DISPATCH') AS first_dispatch_date
    FROM order_states FULL JOIN staged_scans USING (order_number)
    GROUP BY ALL
)
