SELECT
    precinct,
    CAST(row_number() OVER (PARTITION BY precinct ORDER BY count(*) DESC, street_address) AS INTEGER) AS position,
    street_address,
    count(*) AS incidents,
    count(*) / sum(count(*)) OVER (PARTITION BY precinct) AS share_of_precinct
FROM ${incidents}
WHERE precinct IS NOT NULL AND street_address IS NOT NULL
GROUP BY precinct, street_address
QUALIFY position <= 10
