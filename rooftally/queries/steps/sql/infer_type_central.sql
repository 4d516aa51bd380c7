SELECT id, snapshot_date, title, construction_year, building_type
FROM {{infer_building_type}}
WHERE rule_no = 2 AND construction_year IS NULL
