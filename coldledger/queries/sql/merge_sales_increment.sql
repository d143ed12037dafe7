WITH payloads AS (
    SELECT txn_id, txn_line_no, date_trunc('month', min(ingest_date))::DATE AS batch
    FROM checked_lines
    WHERE errors = ''
    GROUP BY txn_id, txn_line_no, raw
), keys AS (
    SELECT txn_id, txn_line_no, list(batch ORDER BY batch) AS batches FROM payloads GROUP BY ALL
)
SELECT txn_id, txn_line_no, if(len(batches) = 1, 'LIVE', 'RETRACTED') AS line_state,
       batches[1] AS first_batch, batches[2] AS conflict_batch, business_date, channel,
       gross::VARCHAR::DOUBLE AS gross_sales_inr
FROM keys LEFT JOIN staged_lines USING (txn_id, txn_line_no)
