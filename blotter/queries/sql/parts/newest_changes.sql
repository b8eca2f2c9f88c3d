FROM ${changes}
WHERE incident_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_at DESC, change_id DESC) = 1
