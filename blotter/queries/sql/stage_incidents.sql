SELECT
    incident_id, offense_date, offense_datetime, offense_description, offense_category, latitude, longitude,
    street_address, ward, precinct, council_district
FROM ${incidents}
