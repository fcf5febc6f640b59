SELECT city,
       count(*) FILTER (total_mm = 0) AS dry_days,
       count(*) FILTER (total_mm > 0) AS wet_days,
       count(*) FILTER (total_mm >= 0) AS total_days
FROM (SELECT DISTINCT city FROM rainfall) LEFT JOIN {{daily_totals}} USING (city)
GROUP BY city
