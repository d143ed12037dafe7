WITH gaps AS (
    SELECT 'OUTLET' AS kind, outlet_code AS missing_code, business_date, gross
    FROM located_lines WHERE no_outlet
    UNION ALL
    SELECT 'PRODUCT', sku_code, business_date, gross
    FROM staged_lines ANTI JOIN current_products USING (sku_code)
    UNION ALL
    SELECT 'CONVERSION', sku_code, business_date, gross
    FROM staged_lines JOIN line_units USING (txn_id, txn_line_no)
    WHERE unit_status = 'MISSING_CONVERSION'
    UNION ALL
    SELECT 'WAREHOUSE', warehouse_code, business_date, NULL
    FROM staged_scans ANTI JOIN warehouse_master USING (warehouse_code)
)
SELECT kind, missing_code, count(*) AS affected_rows, min(business_date) AS first_date,
       max(business_date) AS last_date, sum(gross)::VARCHAR::DOUBLE AS gross_sales_inr
FROM gaps
GROUP BY ALL
