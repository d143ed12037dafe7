-- Every product change as read, with its errors and issues.
WITH landed AS (
    SELECT file_path, file_row, extract_date,
           struct_pack(*COLUMNS(* EXCLUDE (file_path, file_row, extract_date))) AS raw
    FROM product_master
), typed AS (
    SELECT *,
           @text(sku_code, product_name, category, brand, status, cdc_op),
           @number(case_pack, mrp, list_price, gst_rate_pct),
           @integer(shelf_life_days, is_chilled, cdc_seq), @instant(cdc_ts)
    FROM landed
), judged AS (
    SELECT *,
           [@missing(sku_code, cdc_op, cdc_ts, cdc_seq),
            @invalid(case_pack, mrp, list_price, gst_rate_pct, shelf_life_days, is_chilled, cdc_ts,
                     cdc_seq),
            CASE WHEN is_chilled NOT IN (0, 1) THEN 'UNKNOWN_VALUE:is_chilled' END,
            CASE WHEN cdc_op NOT IN ('I', 'U', 'D') THEN 'UNKNOWN_VALUE:cdc_op' END] AS errors,
           [@missing(product_name, category, brand, case_pack, mrp, list_price, gst_rate_pct,
                     shelf_life_days, is_chilled, status)] AS issues
    FROM typed
)
SELECT * REPLACE (@joined(errors, issues)) FROM judged
