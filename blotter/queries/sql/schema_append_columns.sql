SELECT fact.*, case_status FROM ${merged_fact}
