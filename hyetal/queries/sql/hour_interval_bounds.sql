SELECT *, ((hour(hour_ts) + 23) % 24)::INT AS start_hour, hour(hour_ts)::INT AS end_hour
FROM {{hourly_first_reading}}
