SELECT CAST(hour(offense_datetime) AS INTEGER) AS hour_of_day, offense_category, count(*) AS incidents
FROM ${incidents}
WHERE offense_datetime IS NOT NULL
GROUP BY ALL
