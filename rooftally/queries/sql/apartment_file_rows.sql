SELECT texts['id'] AS id, texts['title'] AS title, snapshot_date,
       texts['compartments'] AS compartments, texts['comfort'] AS comfort,
       numbers['floor'] AS floor, numbers['bathrooms'] AS bathrooms,
       numbers['kitchens'] AS kitchens, numbers['rooms'] AS rooms,
       numbers['built_area'] AS built_area, numbers['usable_area'] AS usable_area,
       numbers['total_usable_area'] AS total_usable_area,
       numbers['construction_year'] AS construction_year, numbers['balconies'] AS balconies,
       numbers['garages'] AS garages, numbers['parking_spots'] AS parking_spots,
       texts['height_regime'] AS height_regime, texts['structure'] AS structure,
       texts['building_type'] AS building_type, numbers['price'] AS price, texts['vat'] AS vat,
       texts['website'] AS website, numbers['total_price'] AS total_price,
       numbers['latitude'] AS latitude, numbers['longitude'] AS longitude, file_path, file_date
FROM {{file_records}}
WHERE kind = 'apartment'
