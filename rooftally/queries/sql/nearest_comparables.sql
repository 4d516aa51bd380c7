WITH offers AS (
    SELECT id, rooms, total_price / usable_area AS rate,
           floor(latitude * 111200) AS y, floor(longitude * 76600) AS x
    FROM apartment_history
    WHERE snapshot_date = '2020-09-29' AND id IS NOT NULL AND rooms IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL AND total_price > 0 AND usable_area > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY rate, latitude, longitude, rooms) = 1
), pairs AS (
    SELECT one.id, other.id AS comparable_id,
           sqrt((one.y - other.y) ** 2 + (one.x - other.x) ** 2) AS distance_m,
           one.rate / other.rate AS price_ratio
    FROM offers AS one JOIN offers AS other ON one.rooms = other.rooms AND one.id <> other.id
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY distance_m, comparable_id))::INT AS rank_no,
       comparable_id, distance_m, price_ratio
FROM pairs
WHERE distance_m <= 1000
QUALIFY rank_no <= 5
