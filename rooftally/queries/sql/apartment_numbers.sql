-- A row for each numeric cell of the apartment history.
SELECT column_name, value
FROM (SELECT * FROM apartment_history) UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    floor, bathrooms, kitchens, rooms, built_area, usable_area, total_usable_area,
    construction_year, balconies, garages, parking_spots, price, total_price, latitude, longitude
))
