-- Each feed's partition column, its required fields, and its other fields and sources.
SELECT feed, partition_column, string_split(required, ' ') AS required,
       string_split(concat_ws(' ', required, optional, partition_column), ' ') AS known
FROM (VALUES
    ('pos_transactions', 'ingest_date', 'txn_id txn_line_no outlet_code channel sku_code event_ts',
     'basket_id quantity qty quantity_units uom unit_price discount_amount tax_amount payment_mode '
     || 'till_id cashier_id promo_code loyalty_id source_file'),
    ('reefer_telemetry', 'dt',
     'device_id telemetry_vendor firmware_version warehouse_code gateway_id reading_ts',
     'vehicle_registration route_code temp_value temp_c temp_f temp_unit humidity_pct '
     || 'door_open_flag battery_pct gps_lat gps_lon'),
    ('wms_scan_events', 'dt', 'scan_id warehouse_code event_type order_number sku_code event_ts',
     'batch_id qty_cases pallet_id dock_door operator_id handheld_device'),
    ('outlet_master', 'extract_date', 'outlet_code cdc_op cdc_ts cdc_seq',
     'outlet_name channel outlet_format city route_code warehouse_code credit_limit '
     || 'credit_terms_days gst_number status'),
    ('product_master', 'extract_date', 'sku_code cdc_op cdc_ts cdc_seq',
     'product_name category brand case_pack mrp list_price gst_rate_pct shelf_life_days '
     || 'is_chilled status'),
    ('sales_order_header', 'extract_date', 'order_number cdc_op cdc_ts cdc_seq',
     'outlet_code warehouse_code route_code order_date requested_delivery_date order_status '
     || 'line_count order_value_gross discount_amount tax_amount source_system')
) AS declared(feed, partition_column, required, optional)
