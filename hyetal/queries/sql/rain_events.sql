WITH wet AS (
    SELECT *,
           lag(hour_ts) OVER (PARTITION BY city ORDER BY hour_ts)
               IS DISTINCT FROM hour_ts - INTERVAL 1 HOUR AS starts
    FROM {{hourly_first_reading}}
    WHERE rainfall_mm > 0
), grouped AS (
    SELECT *,
           max(hour_ts) FILTER (starts) OVER (PARTITION BY city ORDER BY hour_ts) AS first_hour_ts
    FROM wet
)
SELECT city, first_hour_ts,
       max(hour_ts) AS last_hour_ts,
       count(*) AS duration_hours,
       sum(rainfall_mm)::DECIMAL(16, 2) AS total_mm,
       max(rainfall_mm) AS peak_mm,
       first(hour_ts ORDER BY rainfall_mm DESC, hour_ts) AS peak_hour_ts
FROM grouped
GROUP BY city, first_hour_ts
