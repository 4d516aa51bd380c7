SELECT * EXCLUDE (file_date), 'apartment' AS kind FROM {{apartment_file_rows}}
UNION ALL BY NAME
SELECT *, 'house' AS kind FROM {{house_file_rows}}
