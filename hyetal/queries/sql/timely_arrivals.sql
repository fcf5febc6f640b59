-- The first value of each key among the arrivals that are at most a day older than their run.
SELECT * FROM {{complete_arrivals}}
WHERE record_ts BETWEEN run_ts - INTERVAL 24 HOUR AND run_ts
QUALIFY row_number() OVER (PARTITION BY city, record_ts ORDER BY run_ts, arrival_seq) = 1
