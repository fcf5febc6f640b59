SELECT request_id, city, record_ts, rainfall_mm, coalesce(rainfall_mm::VARCHAR, '–') AS shown
FROM dashboard_requests LEFT JOIN {{latest_reading}} USING (city)
