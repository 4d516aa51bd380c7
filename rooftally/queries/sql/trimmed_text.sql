-- The table `input` with Unicode white space trimmed from its text.
SELECT * REPLACE (
    regexp_replace(id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS id,
    regexp_replace(title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS title,
    regexp_replace(compartments, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS compartments,
    regexp_replace(comfort, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS comfort,
    regexp_replace(structure, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS structure,
    regexp_replace(building_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS building_type,
    regexp_replace(vat, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS vat
)
FROM input
