SELECT source_system, count(*) AS orders, count(order_value_gross) AS value_eligible_orders,
       sum(order_value_gross)::VARCHAR::DOUBLE AS recorded_order_value_inr,
       fsum(comparable_order_value_inr) AS comparable_order_value_inr,
       if(source_system = 'PARTNER_API', count(*), 0) AS adjusted_orders
FROM order_states
WHERE @in_default_period(order_date) AND NOT is_deleted
GROUP BY source_system
