WITH bronze AS (
    SELECT id, city, record_ts FROM {{load_bronze}}
), judged AS (
    SELECT arrival_seq, run_ts, city, record_ts, rainfall_mm,
           CASE
               WHEN reject_reason IS NOT NULL THEN 'invalid'
               WHEN id IS NOT NULL THEN 'stored'
               WHEN row_number() OVER in_turn = 1 THEN 'recovered'
               ELSE 'repeat'
           END AS outcome
    FROM {{checked_arrivals}} LEFT JOIN bronze USING (city, record_ts)
    WHERE NOT batch_accepted
    WINDOW in_turn AS (PARTITION BY city, record_ts, reject_reason ORDER BY run_ts, arrival_seq)
), silver AS (
    SELECT city, date_trunc('hour', record_ts) AS hour_ts, min(record_ts) AS record_ts
    FROM (
        SELECT city, record_ts FROM bronze
        UNION ALL
        SELECT city, record_ts FROM judged WHERE outcome = 'recovered'
    )
    GROUP BY 1, 2
)
SELECT judged.*, outcome = 'recovered' AND hour_ts IS NOT NULL AS sets_hour
FROM judged LEFT JOIN silver USING (city, record_ts)
