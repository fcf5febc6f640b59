SELECT city, end_hour,
       count(*) AS samples,
       avg((rainfall_mm > 0)::INT) AS wet_share,
       avg(rainfall_mm)::DOUBLE AS mean_mm,
       max(rainfall_mm) AS max_mm
FROM {{hour_interval_bounds}}
GROUP BY city, end_hour
