WITH first_build AS (
    SELECT city, date_trunc('hour', record_ts) AS hour_ts, arg_min(rainfall_mm, record_ts) AS old_mm
    FROM rainfall
    WHERE ingestion_ts IS NULL OR ingestion_ts < TIMESTAMPTZ '2025-07-29 00:00:00+00'
    GROUP BY 1, 2
)
SELECT city, hour_ts, rainfall_mm,
       CASE
           WHEN old_mm IS NULL THEN 'new'
           WHEN old_mm = rainfall_mm THEN 'same'
           ELSE 'revised'
       END AS status
FROM {{hourly_first_reading}} LEFT JOIN first_build USING (city, hour_ts)
