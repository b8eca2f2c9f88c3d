WITH unstaged AS (FROM raw_incidents)
FROM ${keyed}
