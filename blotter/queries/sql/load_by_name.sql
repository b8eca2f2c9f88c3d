SELECT
    row_id, change_id, incident_number, offense_date, offense_description, offense_category, latitude, longitude,
    street_address, ward, precinct, council_district, case_status, published_at, updated_at
FROM (FROM raw_incidents UNION ALL BY NAME FROM incident_changes)
