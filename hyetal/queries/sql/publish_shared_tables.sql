WITH loaded AS (
    SELECT city, record_ts, rainfall_mm FROM {{load_bronze}}
), states AS (
    SELECT 'first' AS state, city, record_ts, rainfall_mm FROM rainfall
    UNION ALL
    SELECT 'loaded', * FROM loaded
    UNION ALL
    SELECT 'clean', * FROM loaded WHERE rainfall_mm BETWEEN 0 AND 500 AND record_ts >= '2025-01-01'
), contents AS (
    SELECT 'rainfall' AS table_name, * FROM states
    UNION ALL
    SELECT 'mv_rainfall_hourly', state, city, date_trunc('hour', record_ts),
           arg_min(rainfall_mm, record_ts)
    FROM states
    GROUP BY 2, 3, 4
), stages (stage, bronze_state, silver_state) AS (
    VALUES ('create', 'first', 'first'), ('load', 'loaded', 'first'),
           ('refresh', 'loaded', 'loaded'), ('quarantine', 'clean', 'clean'),
           ('compact', 'clean', 'clean')
)
SELECT stage, table_name, record_ts::DATE AS day, count(*) AS row_count,
       count(DISTINCT city) AS cities, sum(rainfall_mm)::DECIMAL(16, 2) AS control_sum
FROM stages JOIN contents ON state = if(table_name = 'rainfall', bronze_state, silver_state)
GROUP BY ALL
