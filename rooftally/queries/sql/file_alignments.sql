SELECT file_path, count(*)::INT AS header_fields,
       CASE WHEN kind IS NULL THEN 'skipped'
            WHEN kind || count(*) NOT IN ('apartment24', 'apartment25', 'house28') THEN 'rejected'
            WHEN count(DISTINCT column_name) < count(*) THEN 'by_position'
            WHEN count(*) = 24 AND bool_or(column_name = 'website') THEN 'by_position'
            ELSE 'by_name' END AS alignment
FROM {{header_names}}
GROUP BY file_path, kind
