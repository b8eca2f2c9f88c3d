WITH unstaged AS ${loaded_records}
SELECT dataset_id, raw.incident_number, raw.offense_date, raw.offense_category
FROM ${staged} s
WHERE s.offense_date >= DATE '2022-01-01'
