WITH RECURSIVE records AS (
    SELECT DISTINCT row_id, lower(trim(incident_id)) AS number, street_address, offense_description, offense_datetime
    FROM ${incidents}
),
links AS (
    SELECT a.row_id, b.row_id AS other FROM records a JOIN records b USING (number) WHERE number NOT IN ('', 'pending')
    UNION
    SELECT a.row_id, b.row_id
    FROM records a JOIN records b USING (street_address, offense_description)
    WHERE abs(epoch_us(a.offense_datetime) - epoch_us(b.offense_datetime)) <= 900000000
),
reached(row_id, origin) AS (
    SELECT row_id, row_id FROM links WHERE row_id <> other
    UNION
    SELECT other, origin FROM reached JOIN links USING (row_id)
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT row_id, min(origin) AS group_id FROM reached GROUP BY row_id)
