SELECT *
FROM (SELECT file_path, record_no, column_name, number FROM {{file_values}} WHERE kind = 'apartment')
PIVOT (max(number) FOR column_name IN (
    'floor', 'bathrooms', 'kitchens', 'rooms', 'built_area', 'usable_area', 'total_usable_area',
    'construction_year', 'balconies', 'garages', 'parking_spots', 'price', 'total_price',
    'latitude', 'longitude'
))
