-- Dashboard requests with their defaults filled in.
SELECT request_id, city,
       coalesce(start_date, requested_at::DATE - 30) AS start_date,
       coalesce(end_date, requested_at::DATE) AS end_date,
       coalesce(chosen_day, requested_at::DATE) AS chosen_day
FROM dashboard_requests
