-- Every accepted record, with its values by column name.
SELECT file_path, record_no, kind, file_date,
       map_from_entries(list((column_name, text))) AS texts,
       map_from_entries(list((column_name, number))) AS numbers,
       max(day) FILTER (column_name = 'snapshot_date') AS snapshot_date
FROM {{file_values}}
GROUP BY ALL
