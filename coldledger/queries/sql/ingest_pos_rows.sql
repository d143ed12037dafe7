SELECT file_path, file_row, ingest_date, schema_version, txn_id, txn_line_no, outlet_code, channel,
       sku_code, event_ts, @double(quantity), uom, @double(unit_price, discount_amount, tax_amount),
       errors = '' AS accepted, errors, issues
FROM checked_lines
