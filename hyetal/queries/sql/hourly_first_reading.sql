-- Each city's earliest reading per hour.
SELECT city, date_trunc('hour', record_ts) AS hour_ts, rainfall_mm
FROM rainfall
QUALIFY row_number() OVER (PARTITION BY city, hour_ts ORDER BY record_ts) = 1
