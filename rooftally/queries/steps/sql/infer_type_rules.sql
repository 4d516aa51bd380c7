WITH input AS (SELECT * FROM apartment_history WHERE building_type IS NULL)
SELECT rule_no, building_type, count(*) AS row_count FROM {{typed_by_rules}} GROUP BY ALL
