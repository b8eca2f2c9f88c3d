SELECT offense_date, offense_category, count(*) AS incidents
FROM ${newest_changes}
WHERE offense_date IS NOT NULL
GROUP BY ALL
