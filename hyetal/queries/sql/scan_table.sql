SELECT * FROM rainfall WHERE record_ts::DATE BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
