WITH notes AS (
    SELECT id, correction_id, balconies FROM corrections
    WHERE balconies IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY noted_at DESC, correction_id DESC) = 1
)
SELECT sighting.* EXCLUDE (loaded_at)
           REPLACE (coalesce(notes.balconies, sighting.balconies) AS balconies),
       correction_id
FROM apartment_history AS sighting
LEFT JOIN notes ON notes.id = sighting.id AND sighting.balconies > 2
