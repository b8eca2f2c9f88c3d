SELECT
    * EXCLUDE (record),
    record ->> '$.":id"' AS source_id,
    record ->> 'incident_number' AS incident_number,
    record ->> 'offense_date' AS offense_date,
    record ->> 'offense_description' AS offense_description,
    record ->> 'offense_category' AS offense_category,
    record ->> 'latitude' AS latitude,
    record ->> 'longitude' AS longitude,
    record ->> 'street_address' AS street_address,
    record ->> 'ward' AS ward,
    record ->> 'precinct' AS precinct,
    record ->> 'council_district' AS council_district
FROM feed_records
