WITH incidents AS ${incidents}
SELECT
    unnest(i.fact), d.full_date, d.year, d.quarter, d.is_weekend, l.* EXCLUDE (location_key), o.* EXCLUDE (offense_key)
FROM incidents i
LEFT JOIN ${calendar} d ON i.date_key = d.date_key
JOIN (SELECT DISTINCT location_key, ward, precinct, council_district FROM incidents) l USING (location_key)
JOIN (SELECT DISTINCT offense_key, offense_category, offense_description FROM incidents) o USING (offense_key)
