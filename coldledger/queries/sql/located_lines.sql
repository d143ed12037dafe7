-- The staged till lines with the outlet version in force at the time of sale.
SELECT line.*, coalesce(outlet.cdc_op, 'D') = 'D' AS no_outlet,
       coalesce(if(no_outlet, NULL, outlet.channel), 'UNKNOWN') AS outlet_channel,
       coalesce(if(no_outlet, NULL, outlet.warehouse_code), 'UNKNOWN') AS warehouse_code
FROM staged_lines AS line
ASOF LEFT JOIN outlet_versions AS outlet
    ON outlet.outlet_code = line.outlet_code AND outlet.cdc_ts <= line.event_ts
