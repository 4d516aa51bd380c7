-- For each numeric cell of the table `filled`, whether it fails the three-sigma test.
SELECT row_no, column_name,
       avg(value) OVER (PARTITION BY column_name) AS mean_value,
       stddev_samp(value) OVER (PARTITION BY column_name) AS sd_value,
       coalesce(sd_value, 0) > 0 AND (abs(value - mean_value) <= 3 * sd_value) IS NOT TRUE AS fails
FROM filled UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    floor, bathrooms, kitchens, rooms, built_area, usable_area, total_usable_area,
    construction_year, balconies, garages, parking_spots, height_regime, price, total_price,
    latitude, longitude
))
