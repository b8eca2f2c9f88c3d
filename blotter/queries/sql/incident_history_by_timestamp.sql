WITH observed AS (
    FROM ${changes}
    WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_no, incident_id ORDER BY updated_at DESC, change_id DESC) = 1
),
accepted AS (
    FROM observed o
    WHERE NOT EXISTS (
        FROM observed e WHERE e.incident_id = o.incident_id AND e.batch_no < o.batch_no AND e.updated_at >= o.updated_at
    )
)
SELECT
    incident_id, offense_datetime, offense_category, street_address, case_status, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY incident_id ORDER BY updated_at) AS valid_to
FROM accepted
