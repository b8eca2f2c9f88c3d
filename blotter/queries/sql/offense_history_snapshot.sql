SELECT
    offense_description,
    offense_category,
    md5(offense_description || '-' || CAST(valid_from AS VARCHAR)) AS scd_id,
    valid_from AS updated_at,
    valid_from,
    valid_to
FROM ${offense_history}
