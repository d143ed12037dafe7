SELECT txn_id, txn_line_no, basket_id, outlet_code, channel, sku_code, event_ts, @double(quantity),
       uom, @double(unit_price, discount_amount, tax_amount), ingest_date, file_path, file_row
FROM staged_lines
