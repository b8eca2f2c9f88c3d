WITH loads AS ${plain_loads},
stored AS ${fact_states}
SELECT DISTINCT
    run_id, row_id, incident_id, offense_datetime, cutoff,
    if(offense_datetime IS NULL, 'no_time', 'before_cutoff') AS reason
FROM loads l JOIN (SELECT DISTINCT step, cutoff FROM stored) USING (step)
WHERE NOT afresh
    AND incident_id IS NOT NULL
    AND (offense_datetime >= cutoff) IS NOT TRUE
    AND NOT EXISTS (FROM stored s WHERE s.step = l.step AND s.fact.incident_id = l.incident_id)
