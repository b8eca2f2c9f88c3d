SELECT row_number() OVER (ORDER BY offense_category NULLS LAST, offense_description NULLS LAST) AS offense_id, *
FROM (SELECT DISTINCT offense_category, offense_description FROM ${incidents})
