WITH history AS ${offense_history}
SELECT
    CAST(year(i.offense_date) AS INTEGER) AS year,
    former.offense_category AS category_then,
    latest.offense_category AS category_now,
    count(*) AS incidents,
    former.offense_category IS DISTINCT FROM latest.offense_category AS restated
FROM ${incidents} i JOIN history former USING (offense_description) JOIN history latest USING (offense_description)
WHERE i.offense_date IS NOT NULL
    AND former.valid_from <= TIMESTAMP '2023-06-15'
    AND (former.valid_to IS NULL OR former.valid_to > TIMESTAMP '2023-06-15')
    AND latest.valid_to IS NULL
GROUP BY ALL
