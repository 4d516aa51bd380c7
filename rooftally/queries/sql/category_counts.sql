WITH ranked AS (
    SELECT column_name, value,
           CASE column_name WHEN 'comfort' THEN ['lux', '1', '2', '3']
                ELSE ['decomandat', 'semidecomandat', 'nedecomandat'] END AS levels,
           coalesce(list_position(levels, value), len(levels) + 1)::INT AS level_no
    FROM {{tidy_categories}} UNPIVOT INCLUDE NULLS (value FOR column_name IN (compartments, comfort))
)
SELECT column_name, level_no, levels[level_no] AS level_name, count(*) AS row_count
FROM ranked
GROUP BY ALL
