WITH days AS (
    SELECT *,
           (lag(day) OVER past = day - 1 AND sign(lag(total_mm) OVER past) = sign(total_mm))
               IS NOT TRUE AS starts
    FROM {{all_daily_totals}}
    WHERE total_mm >= 0
    WINDOW past AS (PARTITION BY city ORDER BY day)
), grouped AS (
    SELECT *, max(day) FILTER (starts) OVER (PARTITION BY city ORDER BY day) AS start_day FROM days
)
SELECT city, start_day,
       max(day) AS end_day,
       CASE WHEN max(total_mm) > 0 THEN 'wet' ELSE 'dry' END AS spell_type,
       count(*) AS length_days,
       sum(total_mm)::DECIMAL(16, 2) AS total_mm
FROM grouped
GROUP BY city, start_day
