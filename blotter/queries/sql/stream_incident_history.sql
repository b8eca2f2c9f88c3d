WITH versions AS (
    FROM ${changes}
    WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_id, updated_at ORDER BY change_id DESC) = 1
)
SELECT
    incident_id, offense_datetime, offense_category, street_address, case_status, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY incident_id ORDER BY updated_at) AS valid_to
FROM versions
