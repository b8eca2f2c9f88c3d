WITH unstaged AS (
    SELECT * REPLACE (
        nullif(trim(offense_date), '') AS offense_date,
        nullif(trim(latitude), '') AS latitude,
        nullif(trim(longitude), '') AS longitude
    )
    FROM raw_incidents
),
converted AS (
    SELECT
        *,
        [
            TRY_CAST(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
            FOR text IN [raw.latitude, raw.longitude]
        ] AS point,
        TRY_CAST(regexp_extract(ward, '^[+-]?\d+$') AS INTEGER) AS ward_no,
        CASE
            WHEN raw.offense_date IS NOT NULL AND offense_datetime IS NULL THEN 'offense_date'
            WHEN raw.latitude IS NOT NULL AND isfinite(point[1]) IS NOT TRUE THEN 'latitude'
            WHEN raw.longitude IS NOT NULL AND isfinite(point[2]) IS NOT TRUE THEN 'longitude'
            WHEN ward IS NOT NULL AND ward_no IS NULL THEN 'ward'
        END AS bad_column
    FROM ${staged}
)
SELECT
    row_id,
    incident_id AS incident_number,
    if(bad_column IS NULL, 'loaded', 'rejected') AS status,
    bad_column,
    if(bad_column IS NULL, offense_datetime, NULL) AS offense_date,
    if(bad_column IS NULL, point[1], NULL) AS latitude,
    if(bad_column IS NULL, point[2], NULL) AS longitude,
    if(bad_column IS NULL, ward_no, NULL) AS ward
FROM converted
