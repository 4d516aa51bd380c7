-- The table `input` with three text columns trimmed and filled with their most frequent values.
WITH trimmed AS (
    SELECT * REPLACE (
        regexp_replace(structure, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS structure,
        regexp_replace(building_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS building_type,
        regexp_replace(vat, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS vat
    )
    FROM input
), modes AS (
    SELECT name, value FROM trimmed UNPIVOT (value FOR name IN (structure, building_type, vat))
    GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) = 1
)
SELECT * REPLACE (
    coalesce(structure, (SELECT value FROM modes WHERE name = 'structure')) AS structure,
    coalesce(building_type, (SELECT value FROM modes WHERE name = 'building_type')) AS building_type,
    coalesce(vat, (SELECT value FROM modes WHERE name = 'vat')) AS vat
)
FROM trimmed
