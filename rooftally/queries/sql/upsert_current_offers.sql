SELECT id, min(snapshot_date) OVER offer AS first_seen, snapshot_date AS last_seen,
       count(*) OVER offer AS sightings, total_price, usable_area, title, website
FROM apartment_history
WHERE id IS NOT NULL AND snapshot_date IS NOT NULL
WINDOW offer AS (PARTITION BY id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY snapshot_date DESC, loaded_at DESC, total_price, usable_area, title, website
)
