WITH plain AS (WITH loads AS ${plain_loads} SELECT fact.* FROM ${final_fact}),
capped AS (WITH loads AS (SELECT * REPLACE (run_at AS cap) FROM ${plain_loads}) SELECT fact.* FROM ${final_fact})
SELECT *, 1::BIGINT AS plain_rows, 0::BIGINT AS capped_rows FROM (FROM plain EXCEPT FROM capped)
UNION ALL
SELECT *, 0, 1 FROM (FROM capped EXCEPT FROM plain)
