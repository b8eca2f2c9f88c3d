WITH feed_records AS (
    SELECT page_id, CAST(generate_subscripts(records, 1) AS INTEGER) AS record_no, dataset_id, unnest(records) AS record
    FROM ${parsed_pages}
),
unstaged AS ${fields_of_records}
SELECT
    page_id, record_no, dataset_id, incident_id, offense_date, offense_datetime, offense_description, offense_category,
    latitude, longitude, street_address, ward, precinct, council_district
FROM ${staged}
