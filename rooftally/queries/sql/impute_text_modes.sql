WITH input AS (SELECT * EXCLUDE (loaded_at) FROM apartment_history)
SELECT * FROM {{filled_with_modes}}
