-- Every till line as read, with its errors and issues.
WITH landed AS (
    SELECT file_path, file_row, ingest_date,
           struct_pack(*COLUMNS(* EXCLUDE (file_path, file_row, ingest_date))) AS raw
    FROM pos_transactions
), typed AS (
    SELECT *,
           @text(txn_id, basket_id, outlet_code, channel, sku_code, uom, payment_mode, cashier_id,
                 promo_code, loyalty_id, source_file),
           @integer(txn_line_no, till_id),
           @number(qty, quantity_units, unit_price, discount_amount, tax_amount),
           @instant(event_ts)
    FROM landed
), merged AS (
    SELECT *, coalesce(@invalid(qty, quantity_units)) IS NOT NULL AS bad_quantity,
           CASE WHEN NOT bad_quantity THEN coalesce(qty, quantity_units) END AS quantity
    FROM typed
), judged AS (
    SELECT *,
           [@missing(txn_id, txn_line_no, outlet_code, channel, sku_code, event_ts),
            @invalid(txn_line_no, till_id, unit_price, discount_amount, tax_amount, event_ts),
            CASE WHEN bad_quantity THEN 'INVALID_TYPE:quantity' END,
            CASE WHEN qty <> quantity_units THEN 'ALIAS_CONFLICT:quantity' END,
            CASE WHEN channel NOT IN ('GT', 'MT', 'HORECA', 'ECOM') THEN 'UNKNOWN_VALUE:channel' END,
            CASE WHEN uom NOT IN ('EA', 'CS') THEN 'UNKNOWN_VALUE:uom' END] AS errors,
           [@missing(basket_id, quantity, uom, unit_price, discount_amount, tax_amount, payment_mode,
                     till_id, cashier_id, promo_code, loyalty_id, source_file),
            @negative(quantity, unit_price, discount_amount, tax_amount)] AS issues
    FROM merged
)
SELECT * REPLACE (@joined(errors, issues)),
       if(ingest_date < DATE '2025-10-01', 'pos-v1', 'pos-v2') AS schema_version,
       @kolkata_date(event_ts) AS business_date,
       quantity * unit_price AS gross,
       gross - discount_amount AS net
FROM judged
