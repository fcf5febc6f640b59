SELECT request_id, hour_ts, start_hour, end_hour, rainfall_mm,
       (1.1 * coalesce(nullif(max(rainfall_mm) OVER request, 0), 1))::DOUBLE AS axis_max
FROM {{request_choices}} AS r
JOIN {{hour_interval_bounds}} AS h ON h.city = r.city AND hour_ts::DATE = chosen_day
WINDOW request AS (PARTITION BY request_id)
