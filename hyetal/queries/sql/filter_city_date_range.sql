SELECT * FROM {{hourly_first_reading}}
WHERE hour_ts::DATE BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
