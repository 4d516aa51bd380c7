WITH stored AS (
    SELECT 'house' AS kind, * FROM house_history WHERE snapshot_date IS NOT NULL
    UNION ALL BY NAME
    SELECT 'apartment' AS kind, * FROM apartment_history WHERE snapshot_date <> '2020-09-29'
    UNION ALL BY NAME
    SELECT DISTINCT 'apartment' AS kind, * EXCLUDE (loaded_at)
    FROM apartment_history WHERE snapshot_date = '2020-09-29'
)
SELECT kind, snapshot_date, count(*) AS row_count, count(DISTINCT id) AS offers,
       sum(total_price) AS total_price_sum
FROM stored
GROUP BY ALL
