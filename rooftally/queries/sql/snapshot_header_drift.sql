SELECT header_name, column_name, count(DISTINCT file_path) AS file_count,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date,
       min(column_no) AS min_column_no, max(column_no) AS max_column_no
FROM {{header_names}}
WHERE kind = 'apartment'
GROUP BY ALL
