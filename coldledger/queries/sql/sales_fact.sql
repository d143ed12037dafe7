SELECT txn_id, txn_line_no, outlet_code, sku_code, channel, business_date,
       gross::VARCHAR::DOUBLE AS gross_sales_inr, net::VARCHAR::DOUBLE AS net_sales_inr,
       eaches::VARCHAR::DOUBLE AS units_eaches, unit_status,
       outlet_channel AS historical_outlet_channel, warehouse_code,
       no_outlet AS missing_outlet_reference,
       sku_code NOT IN (SELECT sku_code FROM current_products) AS missing_current_product_reference,
       ingest_date > business_date AS late_arrival
FROM located_lines JOIN line_units USING (txn_id, txn_line_no)
