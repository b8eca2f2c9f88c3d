WITH loads AS ${plain_loads},
judged AS (
    SELECT *, wins AND step = min(step) FILTER (wins) OVER (PARTITION BY incident_id) AS is_new
    FROM ${taken_rows}
),
history AS ${offense_history},
refused AS (
    SELECT run_id
    FROM (SELECT DISTINCT run_id, offense_description, offense_category FROM loads)
    WHERE offense_description IS NOT NULL
    GROUP BY run_id, offense_description
    HAVING count(*) > 1
),
counted AS (
    SELECT
        r.run_id,
        r.run_at,
        any_value(cutoff) FILTER (NOT afresh) AS cutoff,
        count(taken) AS source_rows,
        count(*) FILTER (NOT taken) AS skipped_rows,
        count(*) FILTER (taken AND incident_id IS NULL) AS null_id_rows,
        count(incident_id) FILTER (taken AND NOT wins) AS duplicate_rows,
        count(*) FILTER (is_new) AS inserted_rows,
        count(*) FILTER (wins AND NOT is_new) AS replaced_rows
    FROM extract_runs r LEFT JOIN judged USING (run_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (run_at),
    CAST(sum(inserted_rows) OVER (ORDER BY run_at, run_id) AS BIGINT) AS fact_rows,
    CASE WHEN source_rows = 0 THEN 'empty' WHEN run_id IN (FROM refused) THEN 'refused' ELSE 'applied' END
        AS snapshot_status,
    (SELECT count(*) FROM history WHERE valid_from = run_at) AS versions_opened,
    (SELECT count(*) FROM history WHERE valid_to = run_at) AS versions_closed
FROM counted
