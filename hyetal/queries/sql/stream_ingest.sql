SELECT city, date_trunc('hour', record_ts) AS hour_ts,
       arg_min(rainfall_mm, record_ts) AS rainfall_mm
FROM {{bronze_by_run}}
WHERE since <= (
    SELECT coalesce(max(run_ts), '-infinity') FROM {{gate_outcomes}} WHERE outcome = 'published'
)
GROUP BY 1, 2
