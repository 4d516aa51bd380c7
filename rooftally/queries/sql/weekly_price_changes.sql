WITH prices AS (
    SELECT week_start, min(total_price) AS price,
           lag(min(total_price)) OVER (PARTITION BY id ORDER BY week_start) AS earlier
    FROM {{sightings_by_week}}
    WHERE id IS NOT NULL AND total_price > 0
    GROUP BY id, week_start
)
SELECT week_start, count(*) AS known_offers, count(*) FILTER (price < earlier) AS cut_offers,
       count(*) FILTER (price > earlier) AS raised_offers,
       median(1 - price / earlier) FILTER (price < earlier) AS median_cut
FROM prices
WHERE earlier IS NOT NULL
GROUP BY week_start
