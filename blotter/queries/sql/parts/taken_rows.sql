-- The rows of "loads", each with its run's cutoff, whether the run took it, and whether it won its id.
SELECT
    *,
    taken AND incident_id IS NOT NULL
        AND row_number() OVER (PARTITION BY step, incident_id, taken ORDER BY row_id DESC) = 1 AS wins
FROM (
    SELECT *, afresh OR coalesce(offense_datetime >= cutoff, false) AS taken
    FROM loads JOIN (SELECT DISTINCT step, cutoff FROM ${fact_states}) USING (step)
)
