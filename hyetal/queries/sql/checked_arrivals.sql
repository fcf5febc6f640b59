-- Each arrival once, with the first constraint that it breaks and the verdict on its batch.
SELECT *, count(reject_reason) OVER (PARTITION BY run_ts) = 0 AS batch_accepted
FROM (
    SELECT DISTINCT *,
           CASE
               WHEN city IS NULL THEN 'null_city'
               WHEN record_ts IS NULL THEN 'null_time'
               WHEN rainfall_mm IS NULL THEN 'null_rain'
               WHEN length(city) > 64 THEN 'long_city'
               WHEN abs(rainfall_mm) > 9999.99 THEN 'overflow'
           END AS reject_reason
    FROM arrivals
)
