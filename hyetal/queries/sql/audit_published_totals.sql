WITH passes AS (
    SELECT load_ts AS published_ts FROM {{validation_history}} WHERE success
), asked AS (
    SELECT choices.*, requested_at, published_ts
    FROM {{request_choices}} AS choices
    JOIN dashboard_requests USING (request_id)
    ASOF LEFT JOIN passes ON requested_at >= published_ts
), hours AS (
    SELECT request_id,
           arg_min(rainfall_mm, record_ts) FILTER (ingestion_ts <= published_ts) AS shown,
           arg_min(rainfall_mm, record_ts) FILTER (ingestion_ts <= requested_at) AS ungated,
           arg_min(rainfall_mm, record_ts) FILTER (record_ts <= requested_at) AS hindsight
    FROM asked JOIN rainfall USING (city)
    WHERE ingestion_ts IS NOT NULL AND record_ts::DATE BETWEEN start_date AND end_date
    GROUP BY request_id, date_trunc('hour', record_ts)
)
SELECT request_id, published_ts,
       coalesce(sum(shown), 0)::DECIMAL(16, 2) AS shown_mm,
       coalesce(sum(ungated), 0)::DECIMAL(16, 2) AS ungated_mm,
       coalesce(sum(hindsight), 0)::DECIMAL(16, 2) AS hindsight_mm
FROM asked LEFT JOIN hours USING (request_id)
GROUP BY ALL
