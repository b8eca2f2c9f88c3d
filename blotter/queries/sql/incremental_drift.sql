WITH loads AS ${plain_loads},
rebuilt AS (
    SELECT fact
    FROM ${latest_download}
    WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY row_id DESC) = 1
)
SELECT
    coalesce(s.fact.incident_id, r.fact.incident_id) AS incident_id,
    CASE WHEN s.fact IS NULL THEN 'missing' WHEN r.fact IS NULL THEN 'withdrawn' ELSE 'stale' END AS drift,
    s.fact.offense_datetime AS stored_datetime,
    r.fact.offense_datetime AS rebuilt_datetime
FROM ${final_fact} s FULL JOIN rebuilt r ON s.fact.incident_id = r.fact.incident_id
WHERE s.fact IS DISTINCT FROM r.fact
