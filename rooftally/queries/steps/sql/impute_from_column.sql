SELECT id, snapshot_date, usable_area, built_area, coalesce(usable_area, built_area) AS living_area
FROM apartment_history
