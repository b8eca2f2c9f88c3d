WITH incidents AS ${incidents}
SELECT 'location' AS dimension, old_location_key AS old_key, location_key AS new_key, count(*) AS fact_rows
FROM incidents GROUP BY ALL
UNION ALL
SELECT 'offense', old_offense_key, offense_key, count(*) FROM incidents GROUP BY ALL
