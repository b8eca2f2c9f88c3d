SELECT
    CAST(floor(latitude * 256) AS INTEGER) AS cell_y,
    CAST(floor(longitude * 256) AS INTEGER) AS cell_x,
    offense_category
FROM ${incidents}
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
