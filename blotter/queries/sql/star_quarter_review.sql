WITH members AS (
    SELECT
        unnest(['ward', 'precinct', 'offense_description', 'hour', 'location']) AS breakdown,
        unnest([
            ward, precinct, offense_description, CAST(hour(offense_datetime) AS VARCHAR),
            if(ward IS NULL AND precinct IS NULL AND council_district IS NULL, 'none', 'known')
        ]) AS member,
        offense_category,
        year
    FROM ${star}
    WHERE quarter = 3 AND year IN (2022, 2023)
),
counts AS (
    SELECT
        * EXCLUDE (year),
        count(*) FILTER (year = 2023) AS incidents,
        count(*) FILTER (year = 2022) AS prior_incidents
    FROM members
    GROUP BY ALL
)
SELECT *, incidents / nullif(sum(incidents) OVER (PARTITION BY breakdown, offense_category), 0) AS share_of_category
FROM counts
