SELECT city,
       hour_ts::DATE AS day,
       count(*) AS hours_with_data,
       sum(rainfall_mm)::DECIMAL(16, 2) AS total_mm,
       CASE sign(total_mm) WHEN 1 THEN 'wet' WHEN 0 THEN 'dry' END AS day_type
FROM {{hourly_first_reading}}
GROUP BY 1, 2
