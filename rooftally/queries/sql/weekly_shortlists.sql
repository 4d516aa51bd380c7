WITH input AS {{sightings_by_week}},
lists AS (
    SELECT week_start, id, min(total_price / coalesce(usable_area, built_area)) AS price_per_sqm,
           (row_number() OVER (PARTITION BY week_start ORDER BY price_per_sqm, id))::INT AS rank_no
    FROM {{rule_verdicts}}
    WHERE id IS NOT NULL AND list_bool_and(passes)
    GROUP BY week_start, id
    QUALIFY rank_no <= 10
)
SELECT lists.week_start, lists.rank_no, lists.id, lists.price_per_sqm,
       earlier.rank_no AS previous_rank_no
FROM lists
LEFT JOIN lists AS earlier ON earlier.id = lists.id AND earlier.week_start = lists.week_start - 7
