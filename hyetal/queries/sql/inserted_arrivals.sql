-- The arrivals that bronze gains: the first of each new key among the accepted batches.
SELECT city, record_ts, rainfall_mm::DECIMAL(6, 2) AS rainfall_mm, run_ts, arrival_seq
FROM {{checked_arrivals}} ANTI JOIN rainfall USING (city, record_ts)
WHERE batch_accepted
QUALIFY row_number() OVER (PARTITION BY city, record_ts ORDER BY run_ts, arrival_seq) = 1
