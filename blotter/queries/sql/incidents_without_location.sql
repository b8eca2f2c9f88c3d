SELECT
    count(*) FILTER (ward IS NULL AND precinct IS NULL AND council_district IS NULL) AS incidents,
    count(*) AS all_incidents,
    incidents / nullif(all_incidents, 0) AS share
FROM ${incidents}
