WITH series AS (
    SELECT request_id, max(period_mm) AS period_mm, max(axis_max) AS daily_axis,
           e'day,total_mm\n' || string_agg(day || ',' || total_mm::DOUBLE || e'\n', '' ORDER BY day)
               AS daily_csv
    FROM {{dashboard_daily}}
    GROUP BY 1
), hours AS (
    SELECT DISTINCT request_id, axis_max AS hourly_axis FROM {{dashboard_hourly}}
), counts AS (
    SELECT request_id,
           max(day_count) FILTER (day_type = 'Wet days') AS wet_days,
           max(day_count) FILTER (day_type = 'Dry days') AS dry_days
    FROM {{dashboard_dry_wet}}
    GROUP BY 1
)
SELECT request_id, rainfall_mm AS live_mm, period_mm, daily_csv, daily_axis, hourly_axis,
       wet_days, dry_days
FROM {{dashboard_live}}
LEFT JOIN series USING (request_id)
LEFT JOIN hours USING (request_id)
JOIN counts USING (request_id)
