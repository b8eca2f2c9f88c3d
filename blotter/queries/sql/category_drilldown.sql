SELECT
    offense_category,
    offense_description,
    count(*) AS incidents,
    count(*) / sum(count(*)) OVER (PARTITION BY offense_category) AS share_of_category
FROM ${incidents}
WHERE offense_category IS NOT NULL
GROUP BY offense_category, offense_description
