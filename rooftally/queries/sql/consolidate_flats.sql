WITH seen AS (
    SELECT *, snapshot_date - ((dayofweek(snapshot_date) + 5) % 7)::INTEGER AS week
    FROM apartment_history JOIN {{same_flat_groups}} USING (id) WHERE snapshot_date IS NOT NULL
), winners AS (
    SELECT flat_id, fact, value
    FROM seen UNPIVOT (value FOR fact IN (
        rooms, bathrooms, kitchens, balconies, floor, built_area, usable_area, construction_year))
    GROUP BY flat_id, fact, value
    QUALIFY row_number() OVER (
        PARTITION BY flat_id, fact ORDER BY count(DISTINCT id) DESC, max(snapshot_date) DESC, value) = 1
), facts AS (
    SELECT * FROM winners PIVOT (min(value) FOR fact IN (
        'rooms', 'bathrooms', 'kitchens', 'balconies', 'floor', 'built_area', 'usable_area',
        'construction_year'))
), best AS (
    SELECT flat_id, total_price AS best_total_price, id AS best_id FROM seen WHERE total_price > 0
    QUALIFY row_number() OVER (PARTITION BY flat_id ORDER BY week DESC, total_price, id) = 1
), totals AS (
    SELECT flat_id, count(DISTINCT id) AS offers, min(snapshot_date) AS first_seen,
        max(snapshot_date) AS last_seen
    FROM seen GROUP BY flat_id
)
SELECT * FROM totals LEFT JOIN facts USING (flat_id) LEFT JOIN best USING (flat_id)
