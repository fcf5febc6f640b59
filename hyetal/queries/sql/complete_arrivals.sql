-- Each arrival once that has a city, a time and a value.
SELECT DISTINCT * FROM arrivals
WHERE city IS NOT NULL AND record_ts IS NOT NULL AND rainfall_mm IS NOT NULL
