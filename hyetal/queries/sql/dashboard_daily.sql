WITH days AS (
    SELECT request_id, city, start_date + unnest(range(end_date - start_date + 1))::INT AS day
    FROM {{request_choices}}
), series AS (
    SELECT request_id, day, coalesce(total_mm, 0)::DECIMAL(16, 2) AS total_mm
    FROM days LEFT JOIN {{all_daily_totals}} USING (city, day)
)
SELECT *,
       (sum(total_mm) OVER request)::DECIMAL(16, 2) AS period_mm,
       (1.1 * coalesce(nullif(max(total_mm) OVER request, 0), 1))::DOUBLE AS axis_max
FROM series
WINDOW request AS (PARTITION BY request_id)
