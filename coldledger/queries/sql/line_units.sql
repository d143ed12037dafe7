-- Each staged till line's quantity in eaches, and how that went.
WITH factors AS (SELECT sku_code, @number(eaches_per_case) FROM uom_conversion AS raw)
SELECT txn_id, txn_line_no,
       quantity * CASE uom WHEN 'EA' THEN 1 WHEN 'CS' THEN eaches_per_case END AS eaches,
       CASE WHEN eaches IS NOT NULL THEN 'CONVERTED_OR_EA'
            WHEN uom IS NOT NULL AND quantity IS NOT NULL THEN 'MISSING_CONVERSION'
            WHEN uom IS NOT NULL THEN 'MISSING_QUANTITY'
            ELSE 'MISSING_SOURCE_UOM' END AS unit_status
FROM staged_lines LEFT JOIN factors USING (sku_code)
