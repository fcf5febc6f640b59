WITH windows AS (
    SELECT city, duration_hours,
           (sum(rainfall_mm) OVER recent)::DECIMAL(16, 2) AS peak_mm,
           hour_ts AS last_hour_ts,
           count(*) OVER recent AS hours_with_data
    FROM (SELECT *, unnest([1, 3, 6, 24]) AS duration_hours FROM {{hourly_first_reading}})
    WINDOW recent AS (
        PARTITION BY city, duration_hours ORDER BY epoch_us(hour_ts) // 3600000000
        RANGE BETWEEN duration_hours - 1 PRECEDING AND CURRENT ROW
    )
)
SELECT * FROM windows
QUALIFY row_number() OVER (
    PARTITION BY city, duration_hours ORDER BY peak_mm DESC, last_hour_ts
) = 1
