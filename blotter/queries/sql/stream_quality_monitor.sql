SELECT
    CAST(updated_at AS DATE) AS update_date,
    count(*) AS total_rows,
    count(*) FILTER (incident_id IS NULL) AS null_ids,
    count(*) FILTER (offense_date IS NULL) AS null_dates,
    count(*) FILTER (offense_date > CAST(updated_at AS DATE)) AS future_dates,
    count(*) FILTER (offense_datetime + INTERVAL 7 DAY < updated_at) AS late_rows,
    CASE WHEN null_ids + null_dates + future_dates > 0 THEN 'fail' WHEN late_rows > 0 THEN 'warn' ELSE 'pass' END
        AS status
FROM ${changes}
GROUP BY update_date
