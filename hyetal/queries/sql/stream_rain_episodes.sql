WITH wet AS (
    SELECT *,
           (lag(record_ts) OVER (PARTITION BY city ORDER BY record_ts)
               >= record_ts - INTERVAL 60 MINUTE) IS NOT TRUE AS starts
    FROM {{timely_arrivals}}
    WHERE rainfall_mm > 0 AND rainfall_mm <= 500
), grouped AS (
    SELECT *, max(record_ts) FILTER (starts) OVER (PARTITION BY city ORDER BY record_ts) AS first_ts
    FROM wet
)
SELECT city, first_ts,
       max(record_ts) AS last_ts,
       count(*) AS wet_readings,
       max(rainfall_mm)::DECIMAL(6, 2) AS peak_mm
FROM grouped
GROUP BY city, first_ts
