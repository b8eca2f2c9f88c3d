WITH target AS (
    SELECT incident_id, offense_datetime, street_address
    FROM ${incidents}
    WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY row_id DESC) = 1
),
batch AS (SELECT incident_id, offense_datetime, case_status FROM ${newest_changes}),
merged AS (FROM target ANTI JOIN batch USING (incident_id) UNION ALL BY NAME FROM batch),
counts AS (
    SELECT
        unnest(['ignore', 'append_new_columns', 'sync_all_columns']) AS policy,
        count(*) AS table_rows,
        count(COLUMNS(*))
    FROM merged
    UNION ALL BY NAME
    SELECT 'fail' AS policy, count(*) AS table_rows, count(COLUMNS(*)) FROM target
)
SELECT policy, column_name, policy = 'fail' AS refused, table_rows, filled_rows
FROM counts UNPIVOT (filled_rows FOR column_name IN (incident_id, offense_datetime, street_address, case_status))
WHERE (policy, column_name) NOT IN (('ignore', 'case_status'), ('sync_all_columns', 'street_address'))
