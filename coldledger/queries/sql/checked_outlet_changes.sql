-- Every outlet change as read, with its errors and issues.
WITH landed AS (
    SELECT file_path, file_row, extract_date,
           struct_pack(*COLUMNS(* EXCLUDE (file_path, file_row, extract_date))) AS raw
    FROM outlet_master
), typed AS (
    SELECT *,
           @text(outlet_code, outlet_name, channel, outlet_format, city, route_code, warehouse_code,
                 gst_number, status, cdc_op),
           @number(credit_limit), @integer(credit_terms_days, cdc_seq), @instant(cdc_ts)
    FROM landed
), judged AS (
    SELECT *,
           [@missing(outlet_code, cdc_op, cdc_ts, cdc_seq),
            @invalid(credit_limit, credit_terms_days, cdc_ts, cdc_seq),
            CASE WHEN channel NOT IN ('GT', 'MT', 'HORECA', 'ECOM') THEN 'UNKNOWN_VALUE:channel' END,
            CASE WHEN cdc_op NOT IN ('I', 'U', 'D') THEN 'UNKNOWN_VALUE:cdc_op' END] AS errors,
           [@missing(outlet_name, channel, outlet_format, city, route_code, warehouse_code,
                     credit_limit, credit_terms_days, gst_number, status)] AS issues
    FROM typed
)
SELECT * REPLACE (@joined(errors, issues)) FROM judged
