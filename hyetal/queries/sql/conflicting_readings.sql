WITH versions AS (
    SELECT city, record_ts, rainfall_mm, run_ts, arrival_seq FROM {{complete_arrivals}}
    UNION ALL
    SELECT city, record_ts, rainfall_mm, '-infinity'::TIMESTAMPTZ, NULL FROM rainfall
)
SELECT city, record_ts,
       count(*) AS versions,
       count(DISTINCT rainfall_mm) AS distinct_values,
       first(rainfall_mm ORDER BY run_ts, arrival_seq) AS first_mm,
       last(rainfall_mm ORDER BY run_ts, arrival_seq) AS last_mm,
       bool_or(arrival_seq IS NULL) AS was_stored
FROM versions
GROUP BY city, record_ts
HAVING distinct_values > 1
