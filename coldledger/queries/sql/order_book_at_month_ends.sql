SELECT as_of, source_system, order_status, count(*) AS orders,
       sum(order_value_gross)::VARCHAR::DOUBLE AS recorded_order_value_inr,
       fsum(comparable_order_value_inr) AS comparable_order_value_inr
FROM order_books SEMI JOIN fiscal_calendar ON calendar_date = as_of
GROUP BY ALL
