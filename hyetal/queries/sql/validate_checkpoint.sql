SELECT *, unexpected_count = 0 AS success, bool_and(success) OVER () AS suite_success
FROM (
    SELECT 'rainfall_run_20250731' AS run_name,
           unnest([1, 2, 3, 4, 5]) AS rule_no,
           unnest(['not_null', 'not_null', 'between', 'between', 'not_null']) AS rule,
           unnest(['city', 'record_ts', 'record_ts', 'rainfall_mm', 'rainfall_mm']) AS column_name,
           count(*) AS element_count,
           unnest([
               count(*) FILTER (city IS NULL),
               count(*) FILTER (record_ts IS NULL),
               count(*) FILTER (year(record_ts) < 2025),
               count(*) FILTER (rainfall_mm NOT BETWEEN 0 AND 500),
               count(*) FILTER (rainfall_mm IS NULL)
           ]) AS unexpected_count
    FROM {{filter_recent_batch}}
)
