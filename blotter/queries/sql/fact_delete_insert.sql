SELECT *
FROM (SELECT fact.* FROM ${incidents} UNION ALL BY NAME SELECT fact.*, batch_no FROM ${changes})
QUALIFY incident_id IS NULL OR batch_no IS NOT DISTINCT FROM max(batch_no) OVER (PARTITION BY incident_id)
