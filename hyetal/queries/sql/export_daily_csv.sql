SELECT city, day, total_mm::DOUBLE AS total_mm FROM {{fill_missing_days}}
