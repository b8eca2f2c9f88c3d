WITH RECURSIVE counts AS (SELECT cell_y, cell_x, count(*) AS incidents FROM ${cells} GROUP BY ALL),
dense AS (FROM counts QUALIFY incidents * count(*) OVER () >= 2 * sum(incidents) OVER ()),
reached(cell_y, cell_x, origin) AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] FROM dense
    UNION
    SELECT d.cell_y, d.cell_x, r.origin
    FROM reached r JOIN dense d
        ON d.cell_y BETWEEN r.cell_y - 1 AND r.cell_y + 1 AND d.cell_x BETWEEN r.cell_x - 1 AND r.cell_x + 1
),
members AS (SELECT cell_y, cell_x, incidents, min(origin) AS region FROM reached NATURAL JOIN dense GROUP BY ALL)
SELECT
    cell_y,
    cell_x,
    incidents,
    region[1] AS region_y,
    region[2] AS region_x,
    count(*) OVER (PARTITION BY region) AS region_cells,
    CAST(sum(incidents) OVER (PARTITION BY region) AS BIGINT) AS region_incidents
FROM members
