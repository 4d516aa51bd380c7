WITH visits AS (
    SELECT DISTINCT id, floor(latitude * 100)::BIGINT AS cell_y, floor(longitude * 100)::BIGINT AS cell_x,
           bool_or(regexp_matches(website, 'baciu|apahida|floresti|becas|exterior|sopor|sannicoara'))
               OVER (PARTITION BY id) AS is_blocked
    FROM apartment_history
    WHERE id IS NOT NULL AND website IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT id, cell_y, cell_x, count(*) OVER cell AS cell_offers,
       count(*) FILTER (is_blocked) OVER cell AS blocked_offers
FROM visits
WINDOW cell AS (PARTITION BY cell_y, cell_x)
QUALIFY NOT is_blocked AND 2 * blocked_offers > cell_offers
