SELECT avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude, avg(incident_count) AS avg_incident_count
FROM ${incidents}
