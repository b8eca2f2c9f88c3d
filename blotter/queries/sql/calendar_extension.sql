WITH years AS (SELECT DISTINCT year(offense_date) AS y FROM ${incidents} WHERE y NOT BETWEEN 2015 AND 2030),
days AS (
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS d FROM years
)
SELECT
    CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
    d AS full_date,
    CAST(year(d) AS INTEGER) AS year,
    CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(month(d) AS INTEGER) AS month_num,
    monthname(d) AS month_name,
    CAST(day(d) AS INTEGER) AS day_of_month,
    CAST(isodow(d) AS INTEGER) AS day_of_week,
    dayname(d) AS day_name,
    isodow(d) >= 6 AS is_weekend,
    CAST(week(d) AS INTEGER) AS week_of_year
FROM days
