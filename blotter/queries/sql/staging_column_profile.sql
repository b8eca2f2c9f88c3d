WITH fields AS (
    SELECT [
        'incident_number', 'offense_date', 'offense_description', 'offense_category', 'latitude', 'longitude',
        'street_address', 'ward', 'precinct', 'council_district'
    ] AS names
),
pairs AS (
    SELECT
        unnest((SELECT names FROM fields)) AS field_name,
        unnest([
            raw.incident_number, raw.offense_date, raw.offense_description, raw.offense_category, raw.latitude,
            raw.longitude, raw.street_address, raw.ward, raw.precinct, raw.council_district
        ]) AS raw_value,
        unnest([
            incident_id, offense_datetime::VARCHAR, offense_description, offense_category, latitude::VARCHAR,
            longitude::VARCHAR, street_address, ward, precinct, council_district
        ]) AS staged_value,
        row_id
    FROM ${incidents}
)
SELECT
    field_name,
    count(row_id) - count(raw_value) AS raw_nulls,
    count(row_id) - count(staged_value) AS staged_nulls,
    count(DISTINCT raw_value) AS raw_distinct,
    count(DISTINCT staged_value) AS staged_distinct,
    CAST(max(length(raw_value)) AS INTEGER) AS max_raw_length
FROM (SELECT unnest(names) AS field_name FROM fields) LEFT JOIN pairs USING (field_name)
GROUP BY field_name
