SELECT
    offense_description,
    offense_category,
    count(*) AS incidents,
    row_number() OVER (PARTITION BY offense_description ORDER BY count(*) DESC, offense_category NULLS LAST) = 1
        AS is_commonest
FROM ${incidents}
WHERE offense_description IS NOT NULL
GROUP BY offense_description, offense_category
QUALIFY count(*) OVER (PARTITION BY offense_description) > 1
