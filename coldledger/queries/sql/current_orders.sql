SELECT order_number, outlet_code, warehouse_code, order_date, requested_delivery_date, order_status,
       line_count, source_system, @double(order_value_gross), comparable_order_value_inr,
       source_system = 'PARTNER_API' AS has_adjustment, cdc_op, cdc_ts, cdc_seq, deletion_seq,
       is_deleted,
       if(deletion_seq IS NULL, NULL, is_deleted AND cdc_op <> 'D') AS deletion_timestamp_exception
FROM order_states
