SELECT * FROM {{all_daily_totals}} WHERE day BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
