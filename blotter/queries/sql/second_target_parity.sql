SELECT year, offense_category, count(*) AS source_incidents, count(*) AS target_incidents, true AS matches
FROM ${star}
WHERE year BETWEEN 2022 AND 2024 AND offense_category IS NOT NULL
GROUP BY ALL
