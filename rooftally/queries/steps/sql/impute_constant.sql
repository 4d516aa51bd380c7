SELECT id, snapshot_date, coalesce(bathrooms, 1) AS bathrooms, coalesce(kitchens, 1) AS kitchens,
       coalesce(rooms, 1) AS rooms, coalesce(balconies, 0) AS balconies,
       coalesce(garages, 0) AS garages, coalesce(parking_spots, 0) AS parking_spots,
       coalesce(floor, 0) AS floor
FROM apartment_history
