-- The offense history that the staged rows of "observed" leave.
WITH pairs AS (
    SELECT DISTINCT run_at, offense_description, offense_category FROM observed WHERE offense_description IS NOT NULL
),
changed AS (
    FROM pairs
    WHERE run_at NOT IN (SELECT run_at FROM pairs GROUP BY run_at, offense_description HAVING count(*) > 1)
    WINDOW earlier AS (PARTITION BY offense_description ORDER BY run_at)
    QUALIFY row_number() OVER earlier = 1 OR offense_category IS DISTINCT FROM lag(offense_category) OVER earlier
)
SELECT
    offense_description,
    offense_category,
    run_at AS valid_from,
    lead(run_at) OVER (PARTITION BY offense_description ORDER BY run_at) AS valid_to
FROM changed
