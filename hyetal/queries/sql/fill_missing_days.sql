SELECT city, day, coalesce(total_mm, 0)::DECIMAL(16, 2) AS total_mm
FROM {{city_calendar}} LEFT JOIN {{all_daily_totals}} USING (city, day)
