SELECT city,
       max(rainfall_mm)::DECIMAL(16, 2) AS peak_mm,
       (1.1 * coalesce(nullif(max(rainfall_mm), 0), 1))::DOUBLE AS axis_max
FROM {{filter_city_date_range}}
GROUP BY city
