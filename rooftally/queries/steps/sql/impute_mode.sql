WITH modes AS (
    SELECT name, value
    FROM (SELECT * FROM apartment_history) UNPIVOT (value FOR name IN (structure, building_type, vat))
    GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) = 1
)
SELECT id, snapshot_date,
       coalesce(structure, (SELECT value FROM modes WHERE name = 'structure')) AS structure,
       coalesce(building_type, (SELECT value FROM modes WHERE name = 'building_type'))
           AS building_type,
       coalesce(vat, (SELECT value FROM modes WHERE name = 'vat')) AS vat
FROM apartment_history
