SELECT row_id, incident_id, offense_category
FROM ${incidents}
WHERE offense_category NOT IN ('theft', 'assault', 'robbery')
