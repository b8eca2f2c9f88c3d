SELECT
    offense_category,
    count(*) FILTER (weekday = 1) AS monday,
    count(*) FILTER (weekday = 2) AS tuesday,
    count(*) FILTER (weekday = 3) AS wednesday,
    count(*) FILTER (weekday = 4) AS thursday,
    count(*) FILTER (weekday = 5) AS friday,
    count(*) FILTER (weekday = 6) AS saturday,
    count(*) FILTER (weekday = 7) AS sunday,
    count(*) FILTER (weekday > 5) / nullif(count(*) FILTER (weekday <= 5), 0) AS weekend_ratio
FROM (SELECT *, isodow(offense_date) AS weekday FROM ${incidents} WHERE year(offense_date) BETWEEN 2015 AND 2030)
GROUP BY offense_category
