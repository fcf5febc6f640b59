SELECT city, record_ts, rainfall_mm
FROM rainfall
QUALIFY row_number() OVER (PARTITION BY city ORDER BY record_ts DESC) = 1
