SELECT city, record_ts, rainfall_mm, run_ts
FROM {{complete_arrivals}}
QUALIFY row_number() OVER (PARTITION BY city ORDER BY record_ts DESC, run_ts, arrival_seq) = 1
