WITH milestones AS (
    SELECT order_number,
           min(@kolkata_date(cdc_ts)) FILTER (order_status = 'DELIVERED') AS delivered_on,
           min(@kolkata_date(cdc_ts)) FILTER (order_status = 'DISPATCHED') AS dispatched_on
    FROM staged_order_changes
    GROUP BY ALL
), months AS (
    SELECT date_trunc('month', requested_delivery_date)::DATE AS month, count(*) AS orders_due,
           count(delivered_on) AS delivered_orders,
           count(*) FILTER (delivered_on <= requested_delivery_date) AS on_time_orders,
           count(dispatched_on) AS dispatched_orders,
           count(*) FILTER (dispatched_on <= requested_delivery_date) AS dispatched_in_time,
           count(*) FILTER ((coalesce(delivered_on, dispatched_on) > requested_delivery_date)
                            IS NOT TRUE) AS not_known_late
    FROM order_states JOIN milestones USING (order_number)
    WHERE NOT is_deleted AND requested_delivery_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN delivered_orders > 0 THEN round(10000 * on_time_orders / orders_due) / 100 END
           AS on_time_pct,
       round(10000 * delivered_orders / orders_due) / 100 AS delivery_coverage_pct,
       round(10000 * not_known_late / orders_due) / 100 AS on_time_ceiling_pct
FROM months
