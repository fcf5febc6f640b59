SELECT city,
       lag(hour_ts) OVER (PARTITION BY city ORDER BY hour_ts) + INTERVAL 1 HOUR AS first_missing,
       hour_ts - INTERVAL 1 HOUR AS last_missing,
       (epoch_us(hour_ts) - epoch_us(first_missing)) // 3600000000 AS missing_hours
FROM {{hourly_first_reading}}
QUALIFY missing_hours > 0
