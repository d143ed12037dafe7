SELECT sku_code, product_name, category, brand, @double(case_pack, mrp, list_price, gst_rate_pct),
       shelf_life_days, is_chilled, status, cdc_ts, cdc_seq
FROM staged_product_changes
QUALIFY (cdc_ts, cdc_seq) = max((cdc_ts, cdc_seq)) OVER (PARTITION BY sku_code) AND cdc_op <> 'D'
