SELECT run_ts,
       count(*) AS attempted,
       bool_and(batch_accepted) AS accepted,
       count(inserted.city) AS inserted
FROM {{checked_arrivals}} LEFT JOIN {{inserted_arrivals}} AS inserted USING (run_ts, arrival_seq)
GROUP BY run_ts
