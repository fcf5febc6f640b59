SELECT city, unnest(['Wet days', 'Dry days']) AS day_type, unnest([wet_days, dry_days]) AS day_count
FROM {{dry_wet_days}}
