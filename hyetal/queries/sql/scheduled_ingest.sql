WITH readings AS (
    SELECT p.* REPLACE (TRY_CAST(printf('%.2f', rainfall_mm) AS DECIMAL(6, 2)) AS rainfall_mm),
           run_ts,
           dense_rank() OVER (ORDER BY run_ts, attempt) AS step
    FROM {{parse_weather_payload}} AS p JOIN weather_responses USING (response_id)
), accepted AS (
    SELECT step, run_ts FROM readings
    GROUP BY ALL
    HAVING bool_and(reject_reason IS NULL AND length(city) <= 64 AND rainfall_mm IS NOT NULL)
), bronze AS (
    SELECT city, record_ts, rainfall_mm, 0 AS step FROM rainfall
    UNION ALL
    SELECT city, record_ts, rainfall_mm, step
    FROM readings SEMI JOIN accepted USING (step) ANTI JOIN rainfall USING (city, record_ts)
    QUALIFY row_number() OVER (PARTITION BY city, record_ts ORDER BY step, response_id) = 1
), bad AS (
    SELECT * FROM bronze WHERE rainfall_mm NOT BETWEEN 0 AND 500 OR year(record_ts) < 2025
), passed AS (
    SELECT step FROM accepted
    WHERE NOT EXISTS (
        FROM bad WHERE bad.step <= accepted.step AND record_ts >= run_ts - INTERVAL 24 HOUR
    )
)
SELECT city, date_trunc('hour', record_ts) AS hour_ts,
       arg_min(rainfall_mm, record_ts) AS rainfall_mm
FROM bronze
WHERE step <= (SELECT coalesce(max(step), 0) FROM passed)
GROUP BY 1, 2
