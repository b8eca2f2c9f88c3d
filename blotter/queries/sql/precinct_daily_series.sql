WITH counts AS (
    SELECT precinct, offense_date AS full_date, count(*) AS n
    FROM ${incidents}
    WHERE precinct IS NOT NULL AND year(offense_date) BETWEEN 2015 AND 2025
    GROUP BY ALL
),
spine AS (
    SELECT precinct, unnest(generate_series(DATE '2015-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS full_date
    FROM (SELECT DISTINCT precinct FROM counts)
)
SELECT
    precinct,
    full_date,
    coalesce(n, 0) AS incidents,
    CAST(sum(coalesce(n, 0)) OVER (PARTITION BY precinct ORDER BY full_date ROWS 6 PRECEDING) AS BIGINT) AS incidents_7d
FROM spine LEFT JOIN counts USING (precinct, full_date)
