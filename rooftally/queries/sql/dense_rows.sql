-- The rows of the table `input` with at most seven nulls.
SELECT *, (24 - list_count([id, title, snapshot_date::VARCHAR, compartments, comfort,
                            height_regime, structure, building_type, vat])
              - list_count([floor, bathrooms, kitchens, rooms, built_area, usable_area,
                            total_usable_area, construction_year, balconies, garages,
                            parking_spots, price, total_price, latitude, longitude]))::INT
              AS missing_count
FROM input
WHERE missing_count <= 7
