SELECT count(*) AS incidents
FROM ${incidents}
WHERE offense_category = 'burglary' AND ward = '5' AND offense_date BETWEEN DATE '2023-07-01' AND DATE '2023-09-30'
