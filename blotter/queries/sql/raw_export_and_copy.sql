SELECT * FROM raw_incidents
