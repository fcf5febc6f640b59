SELECT c.city, c.day,
       coalesce(sum(d.total_mm) FILTER (d.day = c.day), 0)::DECIMAL(16, 2) AS total_mm,
       coalesce(sum(d.total_mm) FILTER (d.day > c.day - 7), 0)::DECIMAL(16, 2) AS week_mm,
       count(*) FILTER (d.day > c.day - 7) AS week_days_with_data,
       coalesce(sum(d.total_mm) FILTER (d.day >= DATE '2025-07-01'), 0)::DECIMAL(16, 2)
           AS month_to_date_mm
FROM {{city_calendar}} AS c
LEFT JOIN {{all_daily_totals}} AS d ON d.city = c.city AND d.day <= c.day
GROUP BY c.city, c.day
