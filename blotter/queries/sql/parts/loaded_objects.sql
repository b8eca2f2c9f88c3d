WITH loaded AS (
    FROM ${pages_read}
    WHERE is_sound AND len(records) > 0
    QUALIFY pull_no = max(pull_no) OVER (PARTITION BY dataset_id)
)
SELECT dataset_id, unnest(records) AS record FROM loaded
