SELECT * FROM (
    SELECT 'quarantine' AS list_name,
           row_number() OVER (ORDER BY feed, file_path, file_row) AS entry_no,
           feed AS source, file_path, file_row, reasons AS detail
    FROM rejected_rows
    UNION ALL
    SELECT 'conflicts', row_number() OVER (ORDER BY source_table, business_key),
           source_table, sample_source_file, NULL, business_key
    FROM key_conflict_report
    UNION ALL
    SELECT 'files', row_number() OVER (ORDER BY feed, file_path),
           feed, file_path, NULL, status || '|' || extra_columns
    FROM file_audit
    WHERE (status, extra_columns) <> ('OK', '')
)
WHERE entry_no <= 200
