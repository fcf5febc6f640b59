SELECT city,
       rainfall_mm AS live_mm,
       coalesce(today_mm, 0)::DECIMAL(16, 2) AS today_mm,
       today_peak_mm, period_mm, wet_days, dry_days
FROM {{latest_reading}}
JOIN {{period_total}} USING (city)
JOIN {{dry_wet_days}} USING (city)
LEFT JOIN (
    SELECT city, sum(rainfall_mm) AS today_mm, max(rainfall_mm) AS today_peak_mm
    FROM {{hourly_for_day}}
    GROUP BY city
) USING (city)
