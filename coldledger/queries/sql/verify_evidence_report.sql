WITH amounts AS (
    SELECT 'files' AS section, MAP {
        concat_ws('|', feed, status, 'files'): count(*)::DOUBLE,
        concat_ws('|', feed, status, 'accepted_rows'): sum(accepted_rows),
        concat_ws('|', feed, status, 'rejected_rows'): sum(rejected_rows)} AS items
    FROM file_audit GROUP BY feed, status
    UNION ALL
    SELECT 'coverage', MAP {
        'sales_lines': count(*), 'revenue_eligible_lines': count(gross),
        'units_eligible_lines': count(eaches), 'missing_uom_lines': count(*) - count(uom),
        'missing_conversion_lines': count(*) FILTER (unit_status = 'MISSING_CONVERSION')}
    FROM staged_lines JOIN line_units USING (txn_id, txn_line_no)
    UNION ALL
    SELECT 'completeness', histogram(completeness_status) FROM feed_completeness
    UNION ALL
    SELECT 'cycles', histogram(cycle_status) FROM warehouse_cycles
    UNION ALL
    SELECT 'gateway_gaps', histogram(gap_status) FROM gateway_gaps
    UNION ALL
    SELECT 'deleted_orders', MAP {
        'deleted_orders': count(*), 'stale_delete_timestamps': count(*) FILTER (cdc_op <> 'D')}
    FROM order_states WHERE is_deleted
    UNION ALL
    SELECT 'cold_chain', MAP {
        'distinct_readings': count(*), 'valid_readings': count(ninths),
        'naive_excursions': count(*) FILTER (temp_value > 8),
        'normalized_excursions': count(*) FILTER (ninths > 8 * 9),
        'inferred_units': count(*) - count(stated_unit),
        'corrected_clocks': count(*) FILTER (corrected_ts < reading_ts)}
    FROM staged_readings
    UNION ALL
    SELECT 'sales', MAP {
        'distinct_lines': count(*), 'gross_sales_inr': sum(gross)::VARCHAR::DOUBLE,
        'net_sales_inr': sum(net)::VARCHAR::DOUBLE}
    FROM staged_lines
)
SELECT section, unnest(map_keys(items)) AS item, unnest(map_values(items)) AS amount FROM amounts
