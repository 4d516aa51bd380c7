SELECT id, compartments, floor, bathrooms, usable_area, construction_year, total_price,
       price_per_sqm, website
FROM {{derive_columns}}
