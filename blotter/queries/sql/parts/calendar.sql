WITH fields AS (
    SELECT string_split(line_text, ',') AS f
    FROM calendar_lines
    WHERE regexp_full_match(
        line_text,
        '([+-]?\d+)?,(\d{4}-\d\d-\d\d)?(,([+-]?\d+)?){3},[^,]*(,([+-]?\d+)?){2},[^,]*,(?i:true|false)?,([+-]?\d+)?'
    )
)
SELECT
    TRY_CAST(f[1] AS INTEGER) AS date_key,
    TRY_CAST(f[2] AS DATE) AS full_date,
    TRY_CAST(f[3] AS INTEGER) AS year,
    TRY_CAST(f[4] AS INTEGER) AS quarter,
    TRY_CAST(f[5] AS INTEGER) AS month_num,
    nullif(f[6], '') AS month_name,
    TRY_CAST(f[7] AS INTEGER) AS day_of_month,
    TRY_CAST(f[8] AS INTEGER) AS day_of_week,
    nullif(f[9], '') AS day_name,
    TRY_CAST(f[10] AS BOOLEAN) AS is_weekend,
    TRY_CAST(f[11] AS INTEGER) AS week_of_year
FROM fields
WHERE list_bool_and([f[i] = '' OR TRY_CAST(f[i] AS INTEGER) IS NOT NULL FOR i IN [1, 3, 4, 5, 7, 8, 11]])
    AND (f[2] = '' OR TRY_CAST(f[2] AS DATE) >= DATE '0001-01-01')
