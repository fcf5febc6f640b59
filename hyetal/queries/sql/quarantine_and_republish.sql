SELECT city,
       date_trunc('hour', record_ts) AS hour_ts,
       count(*) FILTER (is_bad) AS removed,
       arg_min(rainfall_mm, record_ts) AS old_mm,
       arg_min(rainfall_mm, record_ts) FILTER (NOT is_bad) AS new_mm
FROM {{judged_readings}}
GROUP BY 1, 2
HAVING bool_or(is_bad)
