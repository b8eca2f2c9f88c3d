WITH unstaged AS (FROM incident_extracts JOIN ${runs} USING (run_id))
FROM ${keyed}
