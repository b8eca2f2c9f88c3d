WITH pulls AS (
    SELECT
        dataset_id,
        pull_no,
        CASE WHEN is_sound THEN count(*) END AS pages_read,
        CASE WHEN is_sound THEN CAST(sum(len(records)) AS BIGINT) END AS total
    FROM ${pages_read}
    GROUP BY dataset_id, pull_no, is_sound
)
SELECT
    dataset_id,
    pull_no,
    CASE WHEN total IS NULL THEN 'failed' WHEN total = 0 THEN 'empty' ELSE 'loaded' END AS status,
    pages_read,
    total AS records,
    (
        SELECT coalesce(arg_max(e.total, e.pull_no), 0)
        FROM pulls e
        WHERE e.dataset_id = p.dataset_id AND e.pull_no <= p.pull_no AND e.total > 0
    ) AS raw_rows_after
FROM pulls p
