WITH counts(relation, row_count) AS (
    SELECT unnest(['raw', 'staging', 'fact', 'reloaded']), count(*) FROM raw_incidents
    UNION ALL
    SELECT 'distinct_ids', count(DISTINCT incident_number) FROM raw_incidents
    UNION ALL
    SELECT 'in_calendar', count(*) FROM ${incidents} SEMI JOIN ${calendar} USING (date_key)
)
SELECT *, difference = 0 AS matches
FROM (SELECT *, row_count - (SELECT count(*) FROM raw_incidents) AS difference FROM counts)
