SELECT offense_description, offense_category, valid_from, count(*) OVER (PARTITION BY offense_description) AS versions
FROM ${offense_history}
QUALIFY valid_to IS NULL
