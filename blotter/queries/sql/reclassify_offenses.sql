SELECT
    row_id, incident_number, offense_date, offense_description,
    if(lower(trim(offense_description)) = 'theft of motor vehicle', 'reclassified_test', offense_category)
        AS offense_category,
    latitude, longitude, street_address, ward, precinct, council_district
FROM raw_incidents
