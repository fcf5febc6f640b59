SELECT * FROM rainfall
UNION ALL
SELECT (SELECT greatest(max(id), 0) FROM rainfall)
           + row_number() OVER (ORDER BY run_ts, arrival_seq),
       city, record_ts, rainfall_mm, run_ts
FROM {{inserted_arrivals}}
