SELECT id, count(*) AS comparables, max(distance_m) AS within_m, 1 - median(price_ratio) AS discount
FROM {{nearest_comparables}}
GROUP BY id
HAVING comparables >= 3 AND discount >= 0.15
