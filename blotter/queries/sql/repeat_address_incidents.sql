WITH records AS (
    SELECT DISTINCT row_id, street_address, offense_datetime
    FROM ${incidents}
    WHERE street_address IS NOT NULL AND offense_datetime IS NOT NULL
)
SELECT
    *,
    count(*) OVER (in_time RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS earlier_30d,
    max(offense_datetime) OVER (in_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
        AS previous_datetime
FROM records
WINDOW in_time AS (PARTITION BY street_address ORDER BY offense_datetime)
