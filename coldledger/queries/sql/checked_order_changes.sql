-- Every order change as read, with its errors and issues.
WITH landed AS (
    SELECT file_path, file_row, extract_date,
           struct_pack(*COLUMNS(* EXCLUDE (file_path, file_row, extract_date))) AS raw
    FROM sales_order_header
), typed AS (
    SELECT *,
           @text(order_number, outlet_code, warehouse_code, route_code, order_status, source_system,
                 cdc_op),
           @date(order_date, requested_delivery_date),
           @number(order_value_gross, discount_amount, tax_amount),
           @integer(line_count, cdc_seq), @instant(cdc_ts)
    FROM landed
), judged AS (
    SELECT *,
           [@missing(order_number, cdc_op, cdc_ts, cdc_seq),
            @invalid(order_date, requested_delivery_date, line_count, order_value_gross,
                     discount_amount, tax_amount, cdc_ts, cdc_seq),
            CASE WHEN source_system NOT IN ('SFA_MOBILE', 'ERP_WEB', 'PARTNER_API')
                 THEN 'UNKNOWN_VALUE:source_system' END,
            CASE WHEN cdc_op NOT IN ('I', 'U', 'D') THEN 'UNKNOWN_VALUE:cdc_op' END] AS errors,
           [@missing(outlet_code, warehouse_code, route_code, order_date, requested_delivery_date,
                     order_status, line_count, order_value_gross, discount_amount, tax_amount,
                     source_system)] AS issues
    FROM typed
)
SELECT * REPLACE (@joined(errors, issues)),
       order_value_gross / if(source_system = 'PARTNER_API', 1.085, 1) AS comparable_order_value_inr
FROM judged
