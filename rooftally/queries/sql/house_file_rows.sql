SELECT texts['id'] AS id, texts['title'] AS title, snapshot_date,
       numbers['bathrooms'] AS bathrooms, numbers['balconies'] AS balconies,
       numbers['kitchens'] AS kitchens, numbers['rooms'] AS rooms, numbers['terraces'] AS terraces,
       numbers['footprint_area'] AS footprint_area, numbers['developed_area'] AS developed_area,
       numbers['terraces_area'] AS terraces_area, numbers['usable_area'] AS usable_area,
       numbers['construction_year'] AS construction_year, texts['street_front'] AS street_front,
       texts['roof_cover'] AS roof_cover, numbers['fronts'] AS fronts,
       numbers['garages'] AS garages, numbers['parking_spots'] AS parking_spots,
       texts['height_regime'] AS height_regime, texts['structure'] AS structure,
       texts['land_area'] AS land_area, numbers['price'] AS price, texts['vat'] AS vat,
       texts['website'] AS website, numbers['total_price'] AS total_price,
       numbers['latitude'] AS latitude, numbers['longitude'] AS longitude,
       texts['building_type'] AS building_type, file_path
FROM {{file_records}}
WHERE kind = 'house'
