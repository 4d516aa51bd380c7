SELECT * EXCLUDE (loaded_at) REPLACE (coalesce(usable_area, built_area) AS usable_area),
       try_cast(regexp_extract(height_regime, '[0-9]+') AS DOUBLE) - floor AS floor_position,
       total_price / nullif(coalesce(usable_area, built_area), 0) AS price_per_sqm
FROM apartment_history
