WITH trimmed AS (
    SELECT * EXCLUDE (id, title, street_front, roof_cover, structure, vat, website, building_type)
        REPLACE (
            try_cast(regexp_extract(land_area, '[0-9]+') AS DOUBLE) AS land_area,
            ('0' || regexp_extract(height_regime, '[0-9]+'))::DOUBLE AS height_regime),
        regexp_replace(
            COLUMNS('^(id|title|street_front|roof_cover|structure|vat|website|building_type)$'),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS '\1'
    FROM house_history
), plausible AS (
    WITH input AS (FROM trimmed) FROM {{within_bounds}}
), filled AS (
    SELECT id, title, snapshot_date, coalesce(bathrooms, 1) AS bathrooms,
        coalesce(balconies, 0) AS balconies, coalesce(kitchens, 1) AS kitchens,
        coalesce(rooms, 1) AS rooms, coalesce(terraces, 0) AS terraces,
        coalesce(footprint_area, median(footprint_area) OVER ()) AS footprint_area,
        coalesce(developed_area, median(developed_area) OVER ()) AS developed_area,
        coalesce(terraces_area, 0) AS terraces_area,
        coalesce(usable_area, median(usable_area) OVER ()) AS usable_area,
        coalesce(construction_year, median(construction_year) OVER ()) AS construction_year,
        street_front,
        coalesce(roof_cover, (SELECT roof_cover FROM plausible GROUP BY 1
                              ORDER BY count(roof_cover) DESC, 1 LIMIT 1)) AS roof_cover,
        fronts, coalesce(garages, 0) AS garages, coalesce(parking_spots, 0) AS parking_spots,
        coalesce(height_regime, median(height_regime) OVER ()) AS height_regime,
        coalesce(structure, (SELECT structure FROM plausible GROUP BY 1
                             ORDER BY count(structure) DESC, 1 LIMIT 1)) AS structure,
        coalesce(land_area, median(land_area) OVER ()) AS land_area, price,
        coalesce(vat, (SELECT vat FROM plausible GROUP BY 1
                       ORDER BY count(vat) DESC, 1 LIMIT 1)) AS vat,
        website, total_price, latitude, longitude,
        coalesce(building_type, (SELECT building_type FROM plausible GROUP BY 1
                                 ORDER BY count(building_type) DESC, 1 LIMIT 1)) AS building_type
    FROM plausible
)
SELECT * FROM filled WHERE price IS NOT NULL AND latitude IS NOT NULL
