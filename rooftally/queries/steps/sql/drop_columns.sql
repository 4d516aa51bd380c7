SELECT * EXCLUDE (website, loaded_at) FROM apartment_history
