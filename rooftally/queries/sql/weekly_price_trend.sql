WITH prices AS (
    SELECT kind, week_start, id, min(total_price / usable_area) AS rate
    FROM {{both_kinds_by_week}}
    WHERE id IS NOT NULL AND total_price > 0 AND usable_area > 0
    GROUP BY ALL
)
SELECT kind, week_start, count(*) AS offers, median(rate) AS median_price_per_sqm,
       median(rate) / lag(median(rate)) OVER (PARTITION BY kind ORDER BY week_start)
           AS ratio_to_previous
FROM prices
GROUP BY kind, week_start
