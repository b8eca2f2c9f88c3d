WITH loads AS ${plain_loads},
winners AS (FROM ${taken_rows} WHERE wins),
members AS (
    SELECT 'location' AS dimension, location_key AS surrogate_key, ward AS value_1, precinct AS value_2,
        council_district AS value_3, arg_min(run_id, step) AS first_run_id
    FROM winners GROUP BY ALL
    UNION ALL
    SELECT 'offense', offense_key, offense_category, offense_description, NULL, arg_min(run_id, step)
    FROM winners GROUP BY ALL
),
uses AS (
    SELECT unnest(['location', 'offense']) AS dimension, unnest([fact.location_key, fact.offense_key]) AS surrogate_key
    FROM ${final_fact}
)
SELECT members.*, count(uses.surrogate_key) AS fact_rows
FROM members LEFT JOIN uses USING (dimension, surrogate_key)
GROUP BY ALL
