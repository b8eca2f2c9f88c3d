SELECT
    incident_id, date_key, old_location_key AS location_key, old_offense_key AS offense_key, offense_datetime,
    latitude, longitude, street_address, incident_count
FROM ${incidents}
