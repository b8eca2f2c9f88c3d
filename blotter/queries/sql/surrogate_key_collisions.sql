WITH unstaged AS (FROM incident_extracts),
keyed AS ${keyed},
members(dimension, surrogate_key, value_1, value_2, value_3, source_rows) AS (
    SELECT 'location', location_key, ward, precinct, council_district, count(*) FROM keyed GROUP BY ALL
    UNION ALL
    SELECT 'offense', offense_key, offense_category, offense_description, NULL, count(*) FROM keyed GROUP BY ALL
)
SELECT * FROM members QUALIFY count(*) OVER (PARTITION BY dimension, surrogate_key) > 1
