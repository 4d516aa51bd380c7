WITH input AS (SELECT * FROM apartment_history),
variants AS (
    SELECT 'raw' AS variant_name, * FROM input
    UNION ALL BY NAME
    SELECT 'thresholds' AS variant_name, * FROM {{within_bounds}}
    UNION ALL BY NAME
    SELECT 'statistical' AS variant_name, * EXCLUDE (height_regime) FROM {{statistically_clean}}
)
SELECT variant_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       min(value) AS min_value, median(value) AS median_value, avg(value) AS mean_value,
       max(value) AS max_value
FROM variants UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    floor, bathrooms, kitchens, rooms, built_area, usable_area, total_usable_area,
    construction_year, balconies, garages, parking_spots, price, total_price, latitude, longitude
))
GROUP BY ALL
