FROM (
    SELECT fact, row_id FROM ${incidents}
    UNION ALL BY NAME
    SELECT fact, batch_no, updated_at, change_id, case_status FROM ${changes}
)
WHERE fact.incident_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY fact.incident_id ORDER BY batch_no DESC NULLS LAST, updated_at DESC, change_id DESC, row_id DESC
) = 1
