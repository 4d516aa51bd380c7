WITH measures AS (
    SELECT id, snapshot_date, bathrooms, kitchens, rooms, built_area, usable_area,
           total_usable_area, parking_spots, price
    FROM apartment_history
), spreads AS (
    SELECT *, avg(COLUMNS(* EXCLUDE (id, snapshot_date))) OVER () AS 'mean_\0',
           stddev_samp(COLUMNS(* EXCLUDE (id, snapshot_date))) OVER () AS 'sd_\0'
    FROM measures
)
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(mean|sd)_'))
FROM spreads
WHERE abs(bathrooms - mean_bathrooms) <= 3 * sd_bathrooms
  AND abs(kitchens - mean_kitchens) <= 3 * sd_kitchens
  AND abs(rooms - mean_rooms) <= 3 * sd_rooms
  AND abs(built_area - mean_built_area) <= 3 * sd_built_area
  AND abs(usable_area - mean_usable_area) <= 3 * sd_usable_area
  AND abs(total_usable_area - mean_total_usable_area) <= 3 * sd_total_usable_area
  AND abs(parking_spots - mean_parking_spots) <= 3 * sd_parking_spots
  AND abs(price - mean_price) <= 3 * sd_price
