-- Each declared check with each value of its column, and the failures that this value causes.
WITH incidents AS ${incidents},
dates AS ${calendar},
checked(relation, column_name, value) AS (
    SELECT unnest(['staging', 'fact']), 'incident_id', incident_id FROM incidents
    UNION ALL SELECT 'staging', 'offense_date', CAST(offense_date AS VARCHAR) FROM incidents
    UNION ALL SELECT 'fact', 'date_key', CAST(date_key AS VARCHAR) FROM incidents
    UNION ALL SELECT 'fact', 'location_key', location_key FROM incidents
    UNION ALL SELECT 'fact', 'offense_key', offense_key FROM incidents
    UNION ALL SELECT 'fact', 'incident_count', CAST(incident_count AS VARCHAR) FROM incidents
    UNION ALL SELECT 'dim_date', 'date_key', CAST(date_key AS VARCHAR) FROM dates
    UNION ALL SELECT 'dim_date', 'full_date', CAST(full_date AS VARCHAR) FROM dates
    UNION ALL SELECT 'dim_location', 'location_key', location_key FROM incidents
        GROUP BY location_key, ward, precinct, council_district
    UNION ALL SELECT 'dim_offense', 'offense_key', offense_key FROM incidents
        GROUP BY offense_key, offense_category, offense_description
),
declared AS (
    SELECT relation, unnest(check_names) AS check_name, column_name
    FROM (VALUES
        ('staging', 'incident_id', ['not_null', 'unique']),
        ('staging', 'offense_date', ['not_null', 'not_future']),
        ('dim_date', 'date_key', ['not_null', 'unique']),
        ('dim_date', 'full_date', ['not_null']),
        ('dim_location', 'location_key', ['not_null', 'unique']),
        ('dim_offense', 'offense_key', ['not_null', 'unique']),
        ('fact', 'incident_id', ['not_null', 'unique']),
        ('fact', 'date_key', ['not_null', 'relationships']),
        ('fact', 'location_key', ['not_null', 'relationships']),
        ('fact', 'offense_key', ['not_null', 'relationships']),
        ('fact', 'incident_count', ['not_null'])
    ) AS t(relation, column_name, check_names)
),
tallies AS (
    SELECT
        *,
        count(*) AS occurrences,
        bool_or(relation LIKE 'dim%') OVER (PARTITION BY column_name, value) AS in_dimension
    FROM checked
    GROUP BY relation, column_name, value
)
SELECT
    relation,
    check_name,
    column_name,
    value,
    occurrences,
    CASE
        WHEN check_name = 'not_null' AND value IS NULL THEN occurrences
        WHEN check_name = 'unique' AND value IS NOT NULL AND occurrences > 1 THEN 1
        WHEN check_name = 'not_future' AND value > '2026-01-01' THEN occurrences
        WHEN check_name = 'relationships' AND value IS NOT NULL AND NOT in_dimension THEN occurrences
    END AS caused
FROM declared LEFT JOIN tallies USING (relation, column_name)
