SELECT
    CAST(grouping(year, precinct, offense_category) AS INTEGER) AS total_level,
    year,
    precinct,
    offense_category,
    count(*) AS incidents,
    count(DISTINCT incident_id) AS distinct_incidents
FROM (SELECT *, CAST(year(offense_date) AS INTEGER) AS year FROM ${incidents} WHERE year BETWEEN 2015 AND 2030)
GROUP BY CUBE (year, precinct, offense_category)
HAVING count(*) > 0
