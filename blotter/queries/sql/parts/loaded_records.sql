WITH feed_records AS ${loaded_objects}
FROM ${fields_of_records}
