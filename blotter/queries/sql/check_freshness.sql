WITH arrivals(source_name, newest_at) AS (
    SELECT 'raw_incidents', max(published_at) FROM raw_incidents WHERE published_at <= TIMESTAMP '2026-07-02'
    UNION ALL
    SELECT 'incident_changes', max(landed_at) FROM incident_changes WHERE landed_at <= TIMESTAMP '2026-07-02'
    UNION ALL
    SELECT 'feed_pages', max(fetched_at) FROM feed_pages
    WHERE fetched_at <= TIMESTAMP '2026-07-02' AND http_status = 200
)
SELECT
    *,
    date_sub('second', newest_at, TIMESTAMP '2026-07-02') AS age_seconds,
    if(age_seconds <= 604800, 'fresh', 'stale') AS status
FROM arrivals
