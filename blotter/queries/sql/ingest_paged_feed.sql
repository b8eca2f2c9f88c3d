SELECT * FROM ${loaded_records}
