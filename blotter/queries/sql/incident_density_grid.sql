SELECT
    cell_y,
    cell_x,
    CAST(sum(n) AS BIGINT) AS incidents,
    first(offense_category ORDER BY n DESC, offense_category) FILTER (offense_category IS NOT NULL) AS top_category
FROM (SELECT *, count(*) AS n FROM ${cells} GROUP BY ALL)
GROUP BY cell_y, cell_x
