SELECT
    i.row_id, i.incident_id, i.offense_description, i.offense_datetime, h.offense_category AS category_as_of,
    h.valid_from
FROM ${incidents} i
LEFT JOIN ${offense_history} h
    ON h.offense_description = i.offense_description
    AND h.valid_from <= i.offense_datetime
    AND i.offense_datetime < coalesce(h.valid_to, TIMESTAMP 'infinity')
