WITH records AS (SELECT row_id, incident_id, offense_date, count(*) AS copies FROM ${incidents} GROUP BY ALL)
SELECT
    row_id,
    incident_id,
    offense_date,
    CASE
        WHEN incident_id IS NULL THEN 'null_id'
        WHEN offense_date IS NULL THEN 'null_date'
        WHEN offense_date > DATE '2026-01-01' THEN 'future_date'
        WHEN row_id < max(row_id) FILTER (offense_date <= DATE '2026-01-01') OVER (PARTITION BY incident_id)
            THEN 'superseded'
        ELSE 'published'
    END AS outcome,
    copies
FROM records
