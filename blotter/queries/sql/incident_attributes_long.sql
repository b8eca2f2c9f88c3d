SELECT DISTINCT row_id, incident_id, attribute_name, attribute_value
FROM ${incidents} UNPIVOT INCLUDE NULLS (
    attribute_value FOR attribute_name IN (
        offense_description, offense_category, street_address, ward, precinct, council_district
    )
)
