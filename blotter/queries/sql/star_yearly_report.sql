SELECT
    year,
    offense_category,
    count(*) AS incidents,
    CAST(row_number() OVER (ORDER BY year, count(*) DESC, offense_category) AS INTEGER) AS position
FROM ${star}
WHERE year BETWEEN 2022 AND 2024 AND offense_category IS NOT NULL
GROUP BY year, offense_category
QUALIFY position <= 20
