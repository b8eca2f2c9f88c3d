WITH states AS (
    SELECT DISTINCT
        step,
        row_id,
        incident_id,
        (
            incident_id, offense_date, offense_datetime, offense_description, offense_category, latitude, longitude,
            street_address, ward, precinct, council_district
        ) AS staged
    FROM ${downloads}
),
differences AS (
    SELECT
        coalesce(later.step, earlier.step + 1) AS step,
        coalesce(later.row_id, earlier.row_id) AS row_id,
        CASE WHEN earlier.step IS NULL THEN 'inserted' WHEN later.step IS NULL THEN 'deleted' ELSE 'updated' END
            AS change_type,
        if(later.step IS NULL, earlier.incident_id, later.incident_id) AS incident_id
    FROM states earlier FULL JOIN states later ON later.row_id = earlier.row_id AND later.step = earlier.step + 1
    WHERE earlier.staged IS DISTINCT FROM later.staged
)
SELECT run_id, row_id, change_type, incident_id FROM differences JOIN ${runs} USING (step) WHERE step > 1
