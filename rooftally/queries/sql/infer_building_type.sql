WITH input AS (
    SELECT id, snapshot_date, title, construction_year, building_type FROM apartment_history
)
SELECT * FROM {{typed_by_rules}}
