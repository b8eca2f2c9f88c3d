WITH changes AS ${changes},
spine AS (
    FROM (
        SELECT 'week' AS step, DATE '2026-01-04' + 7 * n::INTEGER AS as_of_date FROM range(60) steps(n)
        UNION ALL
        SELECT 'month', CAST(DATE '2026-01-31' + to_months(n::INTEGER) AS DATE) FROM range(12) steps(n)
    )
    WHERE as_of_date <= DATE '2026-06-30'
),
standing AS (
    SELECT step, as_of_date, incident_id, case_status
    FROM spine JOIN changes ON CAST(updated_at AS DATE) <= as_of_date
    WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY step, as_of_date, incident_id ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT d.step, d.as_of_date, s.case_status, count(c.incident_id) AS incidents
FROM spine d
CROSS JOIN (SELECT DISTINCT case_status FROM changes) s
LEFT JOIN standing c
    ON (c.step, c.as_of_date) = (d.step, d.as_of_date) AND c.case_status IS NOT DISTINCT FROM s.case_status
GROUP BY ALL
