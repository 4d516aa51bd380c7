SELECT *, snapshot_date - ((isodow(snapshot_date) + 5) % 7)::INT AS week_start
FROM (
    SELECT 'apartment' AS kind, * FROM apartment_history
    UNION ALL BY NAME
    SELECT 'house' AS kind, * FROM house_history
)
WHERE snapshot_date IS NOT NULL
