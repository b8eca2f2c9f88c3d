SELECT incident_number AS incident_id, count(*) AS occurrences, count(DISTINCT row_id) AS source_records
FROM raw_incidents
WHERE incident_number IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
