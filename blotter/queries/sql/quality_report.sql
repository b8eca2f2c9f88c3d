SELECT
    relation,
    check_name,
    column_name,
    CAST(coalesce(sum(caused), 0) AS BIGINT) AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM ${checked_values}
GROUP BY relation, check_name, column_name
