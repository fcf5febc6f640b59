WITH rules AS (
    SELECT *,
           TRY_CAST(min_value AS DECIMAL(30, 10)) AS min_mm,
           TRY_CAST(max_value AS DECIMAL(30, 10)) AS max_mm,
           try_strptime(min_value, '%Y-%m-%d')::TIMESTAMPTZ AS min_ts,
           try_strptime(max_value, '%Y-%m-%d')::TIMESTAMPTZ AS max_ts,
           list_count([min_value, max_value]) AS bounds
    FROM quality_rules
), counts AS (
    SELECT rule_id, suite_name,
           count(arrival_seq) AS element_count,
           CASE rule_type || ' ' || column_name
               WHEN 'not_null city' THEN count(arrival_seq) - count(city)
               WHEN 'not_null record_ts' THEN count(arrival_seq) - count(record_ts)
               WHEN 'not_null rainfall_mm' THEN count(arrival_seq) - count(rainfall_mm)
               WHEN 'between record_ts' THEN CASE
                   WHEN bool_and(list_count([min_ts, max_ts]) = bounds)
                   THEN count(*) FILTER (record_ts < min_ts OR record_ts > max_ts) END
               WHEN 'between rainfall_mm' THEN CASE
                   WHEN bool_and(list_count([min_mm, max_mm]) = bounds)
                   THEN count(*) FILTER (rainfall_mm < min_mm OR rainfall_mm > max_mm) END
           END AS unexpected_count
    FROM rules LEFT JOIN arrivals ON true
    GROUP BY rule_id, suite_name, rule_type, column_name
)
SELECT *,
       unexpected_count IS NOT DISTINCT FROM 0 AS success,
       bool_and(success) OVER (PARTITION BY suite_name) AS suite_success
FROM counts
