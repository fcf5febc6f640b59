SELECT arrival_seq, run_ts,
       (CASE WHEN reject_reason IS NULL THEN rainfall_mm END)::DECIMAL(6, 2) AS rainfall_mm,
       reject_reason, batch_accepted
FROM {{checked_arrivals}}
