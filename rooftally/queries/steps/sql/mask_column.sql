SELECT * EXCLUDE (loaded_at) REPLACE ('Lorem Ipsum' AS title) FROM apartment_history
