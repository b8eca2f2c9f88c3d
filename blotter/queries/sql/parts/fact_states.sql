-- The whole fact after each step of "loads", whose rows say if their step starts afresh and what caps its cutoff.
-- Every step also has one row without an id, so that an empty fact doesn't end the recursion.
WITH RECURSIVE steps AS (SELECT DISTINCT step, afresh, cap FROM loads),
states AS (
    SELECT 0::BIGINT AS step, NULL::TIMESTAMP AS cutoff, (SELECT any_value(fact) FROM loads WHERE false) AS fact
    UNION ALL
    (
        WITH next AS (
            SELECT
                s.step,
                s.afresh,
                coalesce(max(p.fact.offense_datetime) FILTER (p.fact.offense_datetime <= s.cap), TIMESTAMP '1900-01-01')
                    - INTERVAL 7 DAY AS cutoff
            FROM states p JOIN steps s ON s.step = p.step + 1
            GROUP BY ALL
        ),
        offers AS (
            SELECT n.step, n.cutoff, l.fact, 1 AS is_new, l.row_id
            FROM loads l JOIN next n USING (step)
            WHERE l.incident_id IS NOT NULL AND (n.afresh OR l.offense_datetime >= n.cutoff)
            UNION ALL
            SELECT n.step, n.cutoff, p.fact, 0, 0
            FROM states p JOIN next n ON n.step = p.step + 1
            WHERE NOT n.afresh OR p.fact IS NULL
        )
        SELECT step, cutoff, fact
        FROM offers
        QUALIFY row_number() OVER (PARTITION BY fact.incident_id ORDER BY is_new DESC, row_id DESC) = 1
    )
)
FROM states
