-- The distinct till lines that are alone under their key.
SELECT * FROM distinct_lines
QUALIFY count(*) OVER (PARTITION BY txn_id, txn_line_no) = 1
