WITH loads AS ${plain_loads},
keys AS (
    SELECT fact.incident_id, CAST(fact.date_key AS VARCHAR) AS date_key, fact.location_key, fact.offense_key
    FROM ${final_fact}
),
parents(column_name, missing_key) AS (
    SELECT 'date_key', CAST(date_key AS VARCHAR) FROM ${calendar}
    UNION ALL
    SELECT unnest(['location_key', 'offense_key']), unnest([location_key, offense_key]) FROM ${latest_download}
)
SELECT incident_id, column_name, missing_key
FROM (FROM keys UNPIVOT (missing_key FOR column_name IN (date_key, location_key, offense_key)))
ANTI JOIN parents USING (column_name, missing_key)
