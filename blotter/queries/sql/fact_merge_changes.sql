SELECT fact.*, batch_no AS last_batch_no FROM ${merged_fact}
