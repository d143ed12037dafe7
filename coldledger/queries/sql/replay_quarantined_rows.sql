WITH mapped AS (
    SELECT file_path, file_row, errors AS errors_before,
           translate(COLUMNS(['channel', 'uom']),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    FROM checked_lines
    WHERE errors <> ''
), judged AS (
    SELECT *, [code FOR code IN string_split(errors_before, ',') IF NOT (
                   code = 'UNKNOWN_VALUE:channel' AND channel IN ('GT', 'MT', 'HORECA', 'ECOM')
                   OR code = 'UNKNOWN_VALUE:uom' AND uom IN ('EA', 'CS'))] AS errors_after
    FROM mapped
)
SELECT file_path, file_row, channel, uom, errors_before, @joined(errors_after),
       len(judged.errors_after) = 0 AS recovered
FROM judged
