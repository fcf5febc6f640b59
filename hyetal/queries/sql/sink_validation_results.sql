SELECT *, unexpected_count = 0 AS success, bool_and(success) OVER () AS suite_success
FROM (
    SELECT 'rainfall_run_20250731' AS run_name,
           TIMESTAMPTZ '2025-07-31 18:00:00+00' AS run_ts,
           unnest(range(1, 6)) AS rule_id,
           count(*) AS element_count,
           unnest([
               count(*) FILTER (city IS NULL),
               count(*) FILTER (record_ts IS NULL),
               count(*) FILTER (year(record_ts) < 2025),
               count(*) FILTER (rainfall_mm NOT BETWEEN 0 AND 500),
               count(*) FILTER (rainfall_mm IS NULL)
           ]) AS unexpected_count
    FROM rainfall
)
