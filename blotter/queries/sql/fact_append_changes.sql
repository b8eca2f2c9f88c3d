SELECT fact.* FROM ${incidents} UNION ALL BY NAME SELECT fact.*, batch_no FROM ${changes}
