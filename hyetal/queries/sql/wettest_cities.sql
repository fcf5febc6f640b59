SELECT day,
       (row_number() OVER (PARTITION BY day ORDER BY total_mm DESC, city))::INT AS place,
       city, total_mm
FROM {{all_daily_totals}}
WHERE total_mm > 0
QUALIFY place <= 10
