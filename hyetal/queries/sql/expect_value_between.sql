SELECT 'rainfall_mm' AS column_name,
       count(*) AS element_count,
       count(*) FILTER (rainfall_mm NOT BETWEEN 0 AND 500) AS unexpected_count,
       unexpected_count = 0 AS success
FROM arrivals
