SELECT warehouse_code, count(*) AS order_warehouse_days, count(micros) AS eligible_cycles,
       round(median(micros) / 600000) / 100 AS median_cycle_minutes,
       round(1000000 * count(micros) / count(*)) / 10000 AS coverage_pct,
       count_if(cycle_status = 'NEGATIVE_DURATION')::BIGINT AS reversed_cycles,
       count_if(cycle_status = 'AMBIGUOUS_BOUNDARY')::BIGINT AS ambiguous_cycles,
       coverage_pct < 1 AS low_coverage
FROM (SELECT *, round(cycle_minutes * 60e6) AS micros FROM warehouse_cycles)
WHERE @in_default_period(business_date)
GROUP BY warehouse_code
