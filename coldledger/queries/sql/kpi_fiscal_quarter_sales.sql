WITH days AS (
    SELECT *
    FROM (VALUES (DATE '2025-11-15', DATE '2025-07-01', DATE '2025-09-30', 92),
                 (DATE '2026-01-01', DATE '2025-10-01', DATE '2025-12-31', 92)
    ) AS quarters(as_of, first_day, last_day, length)
    JOIN fiscal_calendar ON date_trunc('quarter', calendar_date) = first_day
    QUALIFY count(*) OVER (PARTITION BY as_of) = length
)
SELECT as_of, fiscal_year, fiscal_quarter, channel, sum(gross)::VARCHAR::DOUBLE AS gross_sales_inr,
       first_day, last_day
FROM staged_lines JOIN days ON business_date = calendar_date
GROUP BY ALL
