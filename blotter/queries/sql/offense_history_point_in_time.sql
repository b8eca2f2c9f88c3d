SELECT *
FROM ${offense_history}
WHERE valid_from <= TIMESTAMP '2023-06-15' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2023-06-15')
