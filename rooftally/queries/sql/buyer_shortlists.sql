WITH offers AS (
    SELECT *, coalesce(usable_area, built_area) AS area,
           try_cast(regexp_extract(height_regime, '[0-9]+') AS DOUBLE) - floor AS floors_above
    FROM apartment_history
    WHERE snapshot_date = '2020-09-29' AND id IS NOT NULL AND total_price IS NOT NULL AND area > 0
)
SELECT buyer_id,
       (row_number() OVER (PARTITION BY buyer_id ORDER BY min(total_price / area), id))::INT AS rank_no,
       id, min(total_price / area) AS price_per_sqm
FROM buyer_rules
JOIN offers
  ON (area_over IS NULL OR area > area_over)
 AND (built_after IS NULL OR construction_year > built_after)
 AND (price_under IS NULL OR total_price < price_under)
 AND (position_under IS NULL OR floors_above < position_under)
 AND (NOT needs_parking OR parking_spots IS NOT NULL)
WHERE 0 = list_count(
    [word FOR word IN coalesce(blocked_words, []) IF website IS NULL OR contains(website, word)]
)
GROUP BY buyer_id, id
QUALIFY rank_no <= 10
