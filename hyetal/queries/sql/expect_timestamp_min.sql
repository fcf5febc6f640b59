SELECT 'record_ts' AS column_name,
       count(*) AS element_count,
       count(*) FILTER (year(record_ts) < 2025) AS unexpected_count,
       unexpected_count = 0 AS success
FROM arrivals
