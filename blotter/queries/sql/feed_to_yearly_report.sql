WITH unstaged AS ${loaded_records},
totals AS (
    SELECT dataset_id, CAST(year(offense_date) AS INTEGER) AS year, offense_category, count(*) AS incidents
    FROM ${staged}
    WHERE year(offense_date) BETWEEN 2022 AND 2024 AND offense_category IS NOT NULL
    GROUP BY ALL
)
SELECT
    dataset_id,
    row_number() OVER (PARTITION BY dataset_id ORDER BY year, incidents DESC, offense_category)::INTEGER AS position,
    year,
    offense_category,
    incidents
FROM totals
QUALIFY position <= 20
