SELECT * FROM rainfall WHERE record_ts >= TIMESTAMPTZ '2025-07-30 18:00:00+00'
