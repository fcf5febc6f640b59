SELECT c.city, day,
       count(record_ts) AS readings,
       count(DISTINCT hour(record_ts) * 6 + minute(record_ts) // 10) AS slots_covered,
       count(DISTINCT hour(record_ts)) AS hours_covered,
       CASE hours_covered WHEN 24 THEN 'full' WHEN 0 THEN 'none' ELSE 'partial' END AS status
FROM {{city_calendar}} AS c LEFT JOIN rainfall AS r ON r.city = c.city AND record_ts::DATE = day
GROUP BY c.city, day
