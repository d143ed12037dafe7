SELECT outlet_code, outlet_name, channel, outlet_format, city, route_code, warehouse_code,
       @double(credit_limit), credit_terms_days, gst_number, status, cdc_ts AS valid_from, cdc_seq
FROM outlet_versions
QUALIFY version = max(version) OVER (PARTITION BY outlet_code) AND cdc_op <> 'D'
