SELECT file_path, record_no, text, day AS snapshot_date
FROM {{file_values}}
WHERE kind = 'apartment' AND column_name = 'snapshot_date'
