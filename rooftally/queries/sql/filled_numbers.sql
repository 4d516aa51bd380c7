-- The rows of the table `input` that have a price and a latitude, filled and numbered.
WITH heights AS (
    SELECT * REPLACE (try_cast(regexp_extract(height_regime, '[0-9]+') AS DOUBLE) AS height_regime)
    FROM input
)
SELECT row_number() OVER () AS row_no, * REPLACE (
    coalesce(bathrooms, 1) AS bathrooms, coalesce(kitchens, 1) AS kitchens,
    coalesce(rooms, 1) AS rooms, coalesce(balconies, 0) AS balconies,
    coalesce(garages, 0) AS garages, coalesce(parking_spots, 0) AS parking_spots,
    coalesce(floor, 0) AS floor,
    coalesce(built_area, median(built_area) OVER ()) AS built_area,
    coalesce(usable_area, median(usable_area) OVER ()) AS usable_area,
    coalesce(total_usable_area, median(total_usable_area) OVER ()) AS total_usable_area,
    coalesce(construction_year, median(construction_year) OVER ()) AS construction_year,
    coalesce(height_regime, median(height_regime) OVER ()) AS height_regime
)
FROM heights
QUALIFY price IS NOT NULL AND latitude IS NOT NULL
