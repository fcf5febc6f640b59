-- Hourly values summed per city and day, over all history.
SELECT city, hour_ts::DATE AS day, sum(rainfall_mm)::DECIMAL(16, 2) AS total_mm
FROM {{hourly_first_reading}}
GROUP BY ALL
