-- Final bronze, with the run from which on each row is there.
SELECT city, record_ts, rainfall_mm, '-infinity'::TIMESTAMPTZ AS since FROM rainfall
UNION ALL
SELECT city, record_ts, rainfall_mm, run_ts FROM {{inserted_arrivals}}
