-- The staged rows of "unstaged" with the keys and the measure of the fact.
SELECT
    *,
    CAST(strftime(offense_date, '%Y%m%d') AS INTEGER) AS date_key,
    md5(coalesce(ward, token) || '-' || coalesce(precinct, token) || '-' || coalesce(council_district, token))
        AS location_key,
    md5(coalesce(offense_category, token) || '-' || coalesce(offense_description, token)) AS offense_key,
    md5(coalesce(ward, old) || '|' || coalesce(precinct, old) || '|' || coalesce(council_district, old))
        AS old_location_key,
    md5(coalesce(offense_category, old) || '|' || coalesce(offense_description, old)) AS old_offense_key,
    1 AS incident_count,
    {
        incident_id: incident_id, date_key: date_key, location_key: location_key, offense_key: offense_key,
        offense_datetime: offense_datetime, latitude: latitude, longitude: longitude, street_address: street_address,
        incident_count: incident_count
    } AS fact
FROM (SELECT *, '_dbt_utils_surrogate_key_null_' AS token, '__null__' AS old FROM ${staged})
