WITH gateways AS (
    SELECT gateway_id, list(DISTINCT reading_date) AS heard_on,
           (SELECT list(calendar_date) FROM fiscal_calendar) AS calendar
    FROM staged_readings
    GROUP BY gateway_id
), silent AS (
    SELECT gateway_id, unnest([
        day FOR day IN calendar
        IF day > list_min(heard_on) AND day < list_max(heard_on) AND NOT list_contains(heard_on, day)
    ]) AS missing_date
    FROM gateways
), complete AS (
    SELECT partition_name FROM feed_completeness
    WHERE feed = 'reefer_telemetry' AND completeness_status = 'COMPLETE'
)
SELECT *, if(format('dt={}', missing_date) IN (FROM complete),
             'GATEWAY_SILENCE', 'GATEWAY_SILENCE_OR_INCOMPLETE_PARTITION') AS gap_status
FROM silent
