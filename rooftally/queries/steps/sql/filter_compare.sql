SELECT * EXCLUDE (loaded_at) FROM apartment_history WHERE bathrooms > 2 AND rooms > 2
