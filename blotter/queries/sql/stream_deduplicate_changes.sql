SELECT DISTINCT
    updated_at, case_status, incident_number, offense_date, offense_description, offense_category, latitude, longitude,
    street_address, ward, precinct, council_district
FROM incident_changes
