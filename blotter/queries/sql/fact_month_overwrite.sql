WITH monthly AS (SELECT step, fact.*, date_key // 100 AS month_key FROM ${downloads}),
target AS (SELECT * EXCLUDE (step) FROM monthly WHERE step = 1),
batch AS (
    SELECT * EXCLUDE (step)
    FROM monthly
    WHERE step = (SELECT max(step) FROM monthly) AND offense_datetime >= (
        SELECT date_trunc('month', coalesce(max(offense_datetime), TIMESTAMP '1900-01-01') - INTERVAL 7 DAY) FROM target
    )
)
SELECT * FROM target ANTI JOIN batch USING (month_key)
UNION ALL
SELECT * FROM batch
