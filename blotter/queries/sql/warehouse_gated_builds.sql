WITH downloads AS ${downloads},
gates AS (
    SELECT
        run_id,
        count(*) FILTER (incident_id IS NULL)
            + count(*) FILTER (offense_date IS NULL)
            + count(*) FILTER (offense_date > CAST(run_at AS DATE))
            + count(DISTINCT incident_id) FILTER (sharing_id > 1) AS failures
    FROM (SELECT *, count(*) OVER (PARTITION BY run_id, incident_id) AS sharing_id FROM downloads)
    GROUP BY run_id
),
observed AS (
    SELECT * REPLACE (dense_rank() OVER (ORDER BY step) AS step)
    FROM downloads
    WHERE run_id IN (SELECT run_id FROM gates WHERE failures = 0)
),
loads AS (SELECT *, step = 1 OR full_refresh AS afresh, TIMESTAMP 'infinity' AS cap FROM observed),
facts AS (SELECT step, fact.* FROM ${fact_states} WHERE fact IS NOT NULL),
orphans AS (
    FROM facts f
    WHERE (date_key IS NOT NULL AND NOT EXISTS (FROM ${calendar} c WHERE c.date_key = f.date_key))
        OR NOT EXISTS (FROM loads l WHERE l.step = f.step AND l.location_key = f.location_key)
        OR NOT EXISTS (FROM loads l WHERE l.step = f.step AND l.offense_key = f.offense_key)
),
builds AS (
    SELECT *, (SELECT max(step) FROM loads l WHERE l.run_at <= r.run_at) AS published
    FROM extract_runs r LEFT JOIN gates USING (run_id)
)
SELECT
    run_id,
    CASE WHEN failures IS NULL THEN 'empty' WHEN failures > 0 THEN 'blocked' ELSE 'published' END AS status,
    coalesce(failures, 0) AS staging_failures,
    (SELECT count(*) FROM facts WHERE step = published) AS fact_rows,
    (SELECT count(DISTINCT (ward, precinct, council_district)) FROM loads WHERE step = published) AS location_rows,
    (SELECT count(DISTINCT (offense_category, offense_description)) FROM loads WHERE step = published) AS offense_rows,
    (SELECT count(*) FROM ${versions_of_observed} WHERE valid_from <= b.run_at) AS history_rows,
    (SELECT count(*) FROM orphans WHERE step = published) AS orphan_facts
FROM builds b
