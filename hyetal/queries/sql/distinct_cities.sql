SELECT city, row_number() OVER (ORDER BY city) AS sort_no
FROM (SELECT DISTINCT city FROM rainfall)
