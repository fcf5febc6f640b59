-- Stored readings, marked `is_bad` if they break a standard rule.
SELECT *, rainfall_mm NOT BETWEEN 0 AND 500 OR year(record_ts) < 2025 AS is_bad FROM rainfall
