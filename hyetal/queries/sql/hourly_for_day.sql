SELECT city, hour_ts, start_hour, end_hour, rainfall_mm
FROM {{hour_interval_bounds}}
WHERE hour_ts::DATE = DATE '2025-07-31'
