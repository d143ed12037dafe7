SELECT this.outlet_code, this.cdc_ts AS valid_from, later.cdc_ts AS valid_to,
       this.cdc_op = 'D' AS is_deleted, this.cdc_op, this.cdc_seq, this.channel, this.warehouse_code,
       this.status, earlier.channel AS previous_channel, earlier.cdc_op AS previous_operation
FROM outlet_versions AS this
LEFT JOIN outlet_versions AS earlier
    ON earlier.outlet_code = this.outlet_code AND earlier.version = this.version - 1
LEFT JOIN outlet_versions AS later
    ON later.outlet_code = this.outlet_code AND later.version = this.version + 1
