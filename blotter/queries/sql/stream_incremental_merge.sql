SELECT fact.*, updated_at, change_id FROM ${newest_changes}
