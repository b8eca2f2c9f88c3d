SELECT DISTINCT location_key, ward, precinct, council_district FROM ${incidents}
