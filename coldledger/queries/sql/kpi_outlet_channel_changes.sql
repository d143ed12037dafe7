SELECT this.outlet_code, this.cdc_ts AS valid_from, earlier.channel AS previous_channel,
       this.channel AS new_channel, this.cdc_seq, this.file_path, this.file_row
FROM outlet_versions AS this
JOIN outlet_versions AS earlier
    ON earlier.outlet_code = this.outlet_code AND earlier.version = this.version - 1
WHERE 'D' NOT IN (this.cdc_op, earlier.cdc_op) AND this.channel <> earlier.channel
  AND @kolkata_date(this.cdc_ts) BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
