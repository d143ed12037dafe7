WITH published AS (
    SELECT week_ending, channel, @number(gross_sales_inr)
    FROM finance_weekly_report AS raw
    WHERE week_ending IS NOT NULL AND channel IS NOT NULL
), counted AS (
    SELECT 1 AS step, ingest_date AS day, channel, gross FROM checked_lines WHERE errors = ''
    UNION ALL SELECT 2, ingest_date, channel, gross FROM distinct_lines
    UNION ALL SELECT 3, ingest_date, channel, gross FROM staged_lines
    UNION ALL SELECT 4, business_date, channel, gross FROM staged_lines
), weeks AS (
    SELECT origin + 7 * trunc((day - origin + 6) / 7)::INTEGER AS week_ending, channel,
           [sum(gross) FILTER (step = 1), sum(gross) FILTER (step = 2),
            sum(gross) FILTER (step = 3), sum(gross) FILTER (step = 4)] AS sums
    FROM (SELECT *, (SELECT min(week_ending) FROM published) AS origin FROM counted)
    GROUP BY ALL
), bridged AS (
    SELECT week_ending, channel, gross_sales_inr AS published_sales,
           ifnull(sums[1], 0) AS raw_ingest_sales, ifnull(sums[2], 0) AS dedup_ingest_sales,
           ifnull(sums[3], 0) AS valid_ingest_sales, ifnull(sums[4], 0) AS corrected_event_sales,
           raw_ingest_sales - dedup_ingest_sales AS duplicate_effect,
           dedup_ingest_sales - valid_ingest_sales AS conflict_effect,
           valid_ingest_sales - corrected_event_sales AS date_effect,
           published_sales - raw_ingest_sales AS unexplained_residual,
           published_sales - corrected_event_sales AS total_variance
    FROM published FULL JOIN weeks USING (week_ending, channel)
)
SELECT week_ending, channel, COLUMNS(* EXCLUDE (week_ending, channel))::VARCHAR::DOUBLE,
       week_ending NOT BETWEEN (SELECT min(calendar_date) + 6 FROM fiscal_calendar)
                           AND (SELECT max(calendar_date) FROM fiscal_calendar) AS partial_week
FROM bridged
