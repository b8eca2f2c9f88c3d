SELECT fact FROM ${fact_states} WHERE step = (SELECT max(step) FROM loads) AND fact IS NOT NULL
