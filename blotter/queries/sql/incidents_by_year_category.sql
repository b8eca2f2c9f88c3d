SELECT CAST(year(offense_date) AS INTEGER) AS year, offense_category, count(*) AS incidents
FROM ${incidents}
WHERE year(offense_date) BETWEEN 2022 AND 2024 AND offense_category IS NOT NULL
GROUP BY ALL
ORDER BY year, incidents DESC, offense_category
LIMIT 20
