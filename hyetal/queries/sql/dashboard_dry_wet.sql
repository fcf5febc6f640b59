WITH counts AS (
    SELECT request_id, count(*) FILTER (total_mm > 0) AS wet, count(*) FILTER (total_mm = 0) AS dry
    FROM {{request_choices}} AS r
    LEFT JOIN {{all_daily_totals}} AS d ON d.city = r.city AND day BETWEEN start_date AND end_date
    GROUP BY request_id
)
SELECT request_id,
       unnest(['Wet days', 'Dry days']) AS day_type,
       unnest([wet, dry]) AS day_count,
       wet + dry AS total_days
FROM counts
