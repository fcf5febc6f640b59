WITH gaps AS (
    SELECT *,
           lead(rainfall_mm) OVER hours AS next_mm,
           (epoch_us(lead(hour_ts) OVER hours) - epoch_us(hour_ts)) // 3600000000 AS apart
    FROM {{plausible_hours}}
    WINDOW hours AS (PARTITION BY city ORDER BY hour_ts)
    QUALIFY apart IN (2, 3)
)
SELECT city,
       hour_ts + to_hours(step) AS hour_ts,
       (apart - 1)::INT AS gap_hours,
       rainfall_mm + (next_mm - rainfall_mm) * step / apart AS estimate_mm
FROM (SELECT *, unnest(range(1, apart)) AS step FROM gaps)
