SELECT CASE grouping(country, month) WHEN 0 THEN 'month' WHEN 1 THEN 'country' ELSE 'all' END
           AS level,
       country, month,
       count(DISTINCT city) AS cities,
       count(*) AS city_days,
       count(*) FILTER (mm > 0) AS wet_days,
       coalesce(sum(mm), 0)::DECIMAL(16, 2) AS total_mm,
       avg(mm)::DOUBLE AS mean_daily_mm
FROM (
    SELECT city,
           regexp_extract(city, ',([^,]*)$', 1) AS country,
           date_trunc('month', day)::DATE AS month,
           total_mm AS mm
    FROM {{all_daily_totals}}
)
GROUP BY ROLLUP (country, month)
