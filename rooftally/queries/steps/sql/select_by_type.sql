SELECT floor, bathrooms, kitchens, rooms, built_area, usable_area, total_usable_area,
       construction_year, balconies, garages, parking_spots, price, total_price, latitude, longitude
FROM apartment_history
