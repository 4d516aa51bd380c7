WITH judged AS (
    SELECT id, [bathrooms, kitchens, rooms, construction_year] AS bounded,
           CASE WHEN bathrooms > 6 THEN 1 WHEN kitchens >= 3 THEN 2 WHEN rooms > 15 THEN 3
                WHEN construction_year >= 2022 THEN 4 ELSE 5 END AS failed
    FROM apartment_history
)
SELECT step_no, column_name,
       (SELECT count(*) FROM judged WHERE failed >= step_no) AS rows_in,
       count(failed) AS rows_removed, count(DISTINCT id) AS offers_removed,
       max(bounded[step_no]) AS worst_value
FROM (VALUES (1, 'bathrooms'), (2, 'kitchens'), (3, 'rooms'), (4, 'construction_year'))
    AS steps (step_no, column_name)
LEFT JOIN judged ON failed = step_no
GROUP BY step_no, column_name
