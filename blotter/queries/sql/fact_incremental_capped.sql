WITH loads AS (SELECT * REPLACE (run_at AS cap) FROM ${plain_loads})
SELECT fact.* FROM ${final_fact}
