SELECT city,
       sum(total_mm)::DECIMAL(16, 2) AS period_mm,
       max(total_mm) AS peak_mm,
       first(day ORDER BY total_mm DESC, day) AS peak_day,
       (1.1 * coalesce(nullif(max(total_mm), 0), 1))::DOUBLE AS axis_max
FROM {{fill_missing_days}}
GROUP BY city
