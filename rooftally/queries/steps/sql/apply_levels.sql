WITH ranked AS (
    SELECT *,
           list_position(['decomandat', 'semidecomandat', 'nedecomandat'], compartments)
               AS compartments_rank,
           list_position(['lux', '1', '2', '3'], comfort) AS comfort_rank
    FROM {{tidy_categories}}
)
SELECT * REPLACE (
    CASE WHEN compartments_rank IS NOT NULL THEN compartments END AS compartments,
    CASE WHEN comfort_rank IS NOT NULL THEN comfort END AS comfort
)
FROM ranked
