WITH days AS (
    SELECT city,
           record_ts::DATE AS day,
           count(*) AS readings,
           count(*) FILTER (rainfall_mm > 0) AS wet_readings,
           count(DISTINCT hour(record_ts)) FILTER (rainfall_mm > 0) AS wet_hours,
           max(rainfall_mm) AS max_mm
    FROM rainfall
    GROUP BY 1, 2
)
SELECT days.* FROM days JOIN {{all_daily_totals}} USING (city, day)
WHERE total_mm = 0 AND max_mm > 0
