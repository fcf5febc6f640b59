SELECT city, record_ts, rainfall_mm, arrival_seq, run_ts
FROM {{complete_arrivals}} ANTI JOIN rainfall USING (city, record_ts)
QUALIFY row_number() OVER (PARTITION BY city, record_ts ORDER BY run_ts, arrival_seq) = 1
