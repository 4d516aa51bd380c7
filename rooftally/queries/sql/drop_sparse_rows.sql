WITH input AS (SELECT * EXCLUDE (website, loaded_at) FROM apartment_history)
SELECT * FROM {{dense_rows}}
