WITH incidents AS ${incidents}
SELECT row_id, incident_id, 'half_coordinates' AS rule_name, 'warn' AS severity
FROM incidents WHERE (latitude IS NULL) <> (longitude IS NULL)
UNION ALL
SELECT row_id, incident_id, 'coordinates_out_of_range', 'error'
FROM incidents WHERE latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
UNION ALL
SELECT row_id, incident_id, 'published_before_offense', 'error'
FROM incidents WHERE published_at < offense_datetime
