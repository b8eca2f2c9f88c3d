-- Stages the relation "unstaged", keeping its other columns. The struct "raw" holds the row as it came.
SELECT
    incident_number AS incident_id,
    CAST(parsed_time AS DATE) AS offense_date,
    parsed_time AS offense_datetime,
    nullif(lower(trim(offense_description)), '') AS offense_description,
    nullif(lower(trim(offense_category)), '') AS offense_category,
    CASE WHEN isfinite(numbers[1]) AND numbers[1] <> 0 THEN numbers[1] END AS latitude,
    CASE WHEN isfinite(numbers[2]) AND numbers[2] <> 0 THEN numbers[2] END AS longitude,
    nullif(lower(trim(street_address)), '') AS street_address,
    nullif(lower(trim(ward)), '') AS ward,
    nullif(lower(trim(precinct)), '') AS precinct,
    nullif(lower(trim(council_district)), '') AS council_district,
    * EXCLUDE (
        parsed_time, numbers, incident_number, offense_date, offense_description, offense_category, latitude,
        longitude, street_address, ward, precinct, council_district
    )
FROM (
    SELECT
        *,
        unstaged AS raw,
        CASE WHEN regexp_full_match(
                trim(offense_date, ' '), '\d{4}[-/]\d\d?[-/]\d\d?([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?'
            ) AND trim(offense_date, ' ') NOT LIKE '0000%'
            THEN TRY_CAST(replace(trim(offense_date, ' '), '/', '-') AS TIMESTAMP)
        END AS parsed_time,
        [
            TRY_CAST(regexp_extract(text, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
            FOR text IN [latitude, longitude]
        ] AS numbers
    FROM unstaged
)
