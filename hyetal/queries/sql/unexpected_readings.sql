SELECT DISTINCT * EXCLUDE (is_broken)
FROM (
    SELECT arrival_seq, unnest([1, 2, 3, 4, 5]) AS rule_no, city, record_ts, rainfall_mm,
           unnest([
               city IS NULL,
               record_ts IS NULL,
               year(record_ts) < 2025,
               rainfall_mm NOT BETWEEN 0 AND 500,
               rainfall_mm IS NULL
           ]) AS is_broken
    FROM arrivals
)
WHERE is_broken
