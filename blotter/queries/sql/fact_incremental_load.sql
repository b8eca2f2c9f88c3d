WITH loads AS ${plain_loads}
SELECT fact.* FROM ${final_fact}
