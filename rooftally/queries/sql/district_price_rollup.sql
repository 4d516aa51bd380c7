WITH offers AS (
    SELECT lower(split_part(website, '/', 5)) AS town, lower(split_part(website, '/', 6)) AS district,
           rooms, total_price / usable_area AS rate
    FROM apartment_history
    WHERE id IS NOT NULL AND total_price > 0 AND usable_area > 0 AND len(split(website, '/')) >= 7
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY snapshot_date DESC NULLS LAST, rate, town, district, rooms
    )
)
SELECT (3 - bit_count(grouping(town, district, rooms)))::INT AS level_no, town, district, rooms,
       count(*) AS offers, avg(rate) AS mean_price_per_sqm, median(rate) AS median_price_per_sqm
FROM offers
GROUP BY ROLLUP (town, district, rooms)
HAVING count(*) > 0
