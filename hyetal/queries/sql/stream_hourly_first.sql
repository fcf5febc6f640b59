SELECT city, date_trunc('hour', record_ts) AS hour_ts, record_ts, rainfall_mm
FROM {{timely_arrivals}}
QUALIFY row_number() OVER (PARTITION BY city, hour_ts ORDER BY record_ts) = 1
