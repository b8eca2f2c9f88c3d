-- The runs that have rows, numbered in time order.
SELECT *, row_number() OVER (ORDER BY run_at, run_id) AS step
FROM extract_runs
WHERE run_id IN (SELECT run_id FROM incident_extracts)
