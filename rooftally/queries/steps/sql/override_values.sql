WITH notes AS (
    SELECT id, correction_id, balconies FROM corrections
    WHERE balconies IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY noted_at DESC, correction_id DESC) = 1
)
SELECT id, snapshot_date, notes.balconies, sighting.balconies AS stated, correction_id
FROM apartment_history AS sighting JOIN notes USING (id)
WHERE sighting.balconies > 2 AND sighting.balconies <> notes.balconies
