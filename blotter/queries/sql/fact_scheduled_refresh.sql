WITH loads AS (SELECT * REPLACE (afresh OR full_refresh AS afresh) FROM ${plain_loads})
SELECT fact.* FROM ${final_fact}
