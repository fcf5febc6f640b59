SELECT date_trunc('hour', run_ts) AS run_hour,
       count(*) AS element_count,
       count(*) FILTER (city IS NULL) AS null_city,
       count(*) FILTER (record_ts IS NULL) AS null_time,
       count(*) FILTER (rainfall_mm IS NULL) AS null_rain,
       count(*) FILTER (year(record_ts) < 2025) AS too_early,
       count(*) FILTER (rainfall_mm NOT BETWEEN 0 AND 500) AS out_of_range,
       null_city + null_time + null_rain + too_early + out_of_range = 0 AS success
FROM (SELECT DISTINCT * FROM arrivals)
GROUP BY 1
