WITH RECURSIVE described AS (
    SELECT DISTINCT id, latitude, longitude, rooms, usable_area, coalesce(floor, 0) AS floor
    FROM apartment_history WHERE id IS NOT NULL
), links AS (
    SELECT DISTINCT one.id, two.id AS other
    FROM described AS one JOIN described AS two USING (latitude, longitude, rooms, usable_area, floor)
), reached (id, other) AS (
    SELECT id, id FROM described
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT id, min(other) AS flat_id, count(DISTINCT other) AS group_size FROM reached GROUP BY id
