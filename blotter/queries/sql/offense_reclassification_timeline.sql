SELECT
    offense_description,
    CAST(row_number() OVER versions AS INTEGER) AS version_no,
    lag(offense_category) OVER versions AS previous_category,
    offense_category,
    valid_from,
    valid_to
FROM ${offense_history}
WINDOW versions AS (PARTITION BY offense_description ORDER BY valid_from)
QUALIFY count(*) OVER (PARTITION BY offense_description) > 1
