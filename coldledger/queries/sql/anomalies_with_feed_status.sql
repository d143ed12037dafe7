SELECT business_date, channel, sales, z_score, if(z_score > 0, 'SPIKE', 'DIP') AS direction,
       completeness_status, completeness_status IS DISTINCT FROM 'COMPLETE' AS feed_suspect,
       sales_lines, late_lines
FROM channel_baselines
LEFT JOIN feed_completeness
    ON feed = 'pos_transactions' AND partition_name = format('ingest_date={}', business_date)
WHERE window_days = 28 AND abs(z_score) > 3
