-- The trace of the lowest transaction, without the payload hash, whose encoding is open.
SELECT txn_id, txn_line_no, business_date, channel, outlet_channel AS historical_outlet_channel,
       sku_code, @double(quantity), uom, @double(unit_price),
       gross::VARCHAR::DOUBLE AS gross_sales_inr, eaches::VARCHAR::DOUBLE AS units_eaches, unit_status,
       ingest_date > business_date AS late_arrival, file_path, file_row, schema_version, issues
FROM located_lines JOIN line_units USING (txn_id, txn_line_no)
WHERE txn_id = (SELECT min(txn_id) FROM staged_lines)
