WITH input AS (SELECT * EXCLUDE (loaded_at) FROM apartment_history)
SELECT * REPLACE (
    regexp_replace(height_regime, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS height_regime,
    regexp_replace(website, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS website
)
FROM {{trimmed_text}}
