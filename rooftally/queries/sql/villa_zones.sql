WITH RECURSIVE typed AS (
    SELECT id, floor(latitude * 500)::BIGINT AS cell_y, floor(longitude * 500)::BIGINT AS cell_x,
           regexp_replace(building_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stated
    FROM apartment_history
    WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), cells AS (
    SELECT cell_y, cell_x, count(DISTINCT id) AS offers,
           count(DISTINCT id) FILTER (stated = 'casa/vila') AS villa_offers
    FROM typed
    WHERE stated IN ('casa/vila', 'bloc de apartamente')
    GROUP BY ALL
    HAVING 4 * villa_offers >= offers
), reached (cell_y, cell_x, y, x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM cells
    UNION
    SELECT reached.cell_y, reached.cell_x, cells.cell_y, cells.cell_x
    FROM reached JOIN cells ON abs(cells.cell_y - y) <= 1 AND abs(cells.cell_x - x) <= 1
)
SELECT cell_y, cell_x, offers, villa_offers, min([y, x])[1] AS zone_y, min([y, x])[2] AS zone_x,
       count(*) AS zone_cells
FROM cells JOIN reached USING (cell_y, cell_x)
GROUP BY ALL
