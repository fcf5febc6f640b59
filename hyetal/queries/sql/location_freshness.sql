WITH listed AS (
    SELECT DISTINCT city || ',' || country AS city FROM locations
)
SELECT city,
       max(record_ts) FILTER (record_ts <= TIMESTAMPTZ '2025-07-31 18:00:00+00') AS last_record_ts,
       CASE
           WHEN count(listed.city) = 0 THEN 'unlisted'
           WHEN last_record_ts IS NULL THEN 'never'
           WHEN last_record_ts < TIMESTAMPTZ '2025-07-31 17:00:00+00' THEN 'stale'
           ELSE 'fresh'
       END AS status
FROM listed FULL JOIN rainfall USING (city)
GROUP BY 1
