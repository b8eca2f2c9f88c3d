WITH observed AS (
    SELECT
        incident_id,
        run_at,
        {
            offense_datetime: offense_datetime, offense_category: offense_category,
            offense_description: offense_description, street_address: street_address, precinct: precinct
        } AS tracked
    FROM ${downloads}
    WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, incident_id ORDER BY row_id DESC) = 1
),
changed AS (FROM observed QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY incident_id ORDER BY run_at))
SELECT
    incident_id, tracked.*, run_at AS valid_from,
    lead(run_at) OVER (PARTITION BY incident_id ORDER BY run_at) AS valid_to
FROM changed
