WITH incidents AS ${incidents}
SELECT row_id, 'incident_id' AS column_name, raw.incident_number AS raw_value FROM incidents WHERE incident_id IS NULL
UNION ALL
SELECT row_id, 'offense_date', raw.offense_date FROM incidents WHERE incidents.offense_date IS NULL
