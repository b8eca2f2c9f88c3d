SELECT offense_category, count(*) AS incidents, count(DISTINCT raw.offense_category) AS raw_spellings
FROM ${incidents}
GROUP BY ALL
