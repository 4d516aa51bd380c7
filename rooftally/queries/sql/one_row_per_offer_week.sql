SELECT * EXCLUDE (loaded_at), count(*) OVER (PARTITION BY id, week_start) AS source_rows
FROM {{sightings_by_week}} AS sighting
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id, week_start
    ORDER BY list_count([title, compartments, comfort, height_regime, structure, building_type,
                         vat, website])
             + list_count([floor, bathrooms, kitchens, rooms, built_area, usable_area,
                           total_usable_area, construction_year, balconies, garages,
                           parking_spots, price, total_price, latitude, longitude]) DESC,
             loaded_at DESC, sighting
)
