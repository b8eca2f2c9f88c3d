WITH unstaged AS (SELECT * REPLACE (nullif(lower(trim(case_status)), '') AS case_status) FROM incident_changes)
FROM ${keyed}
