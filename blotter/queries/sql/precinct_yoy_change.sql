WITH assaults AS (
    SELECT precinct, year(offense_date) AS y FROM ${incidents}
    WHERE offense_category = 'assault' AND precinct IS NOT NULL AND y BETWEEN 2015 AND 2025
),
changes AS (
    SELECT
        precinct,
        CAST(year AS INTEGER) AS year,
        count(*) FILTER (y = year) AS incidents,
        count(*) FILTER (y = year - 1) AS prior_incidents,
        incidents - prior_incidents AS yoy_change
    FROM (SELECT *, unnest(range(2016, 2026)) AS year FROM assaults)
    GROUP BY precinct, year
)
SELECT CAST(row_number() OVER (ORDER BY abs(yoy_change) DESC, precinct, year) AS INTEGER) AS position, *
FROM changes
QUALIFY position <= 10
