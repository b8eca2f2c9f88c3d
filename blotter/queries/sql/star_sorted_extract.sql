SELECT
    row_number() OVER (
        ORDER BY year DESC NULLS LAST, precinct NULLS LAST, offense_category NULLS LAST,
            offense_datetime DESC NULLS LAST, incident_id NULLS LAST
    ) AS position,
    year, precinct, offense_category, offense_datetime, incident_id
FROM ${star}
WHERE date_key IN (SELECT date_key FROM ${calendar})
