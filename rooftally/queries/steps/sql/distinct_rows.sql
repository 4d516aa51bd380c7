SELECT DISTINCT * EXCLUDE (loaded_at) FROM apartment_history
