SELECT file_path, kind, file_date, coalesce(header_fields, 0) AS header_fields,
       CASE WHEN kind IS NULL THEN 'skipped' ELSE coalesce(alignment, 'rejected') END AS alignment,
       count(*) FILTER (record_no > 1) AS data_records,
       count(*) FILTER (len(fields) <> coalesce(header_fields, 0)) AS bad_records,
       (max(arrived_at)::DATE - file_date)::INT AS days_late
FROM {{record_fields}} LEFT JOIN {{file_alignments}} USING (file_path)
GROUP BY file_path, kind, file_date, header_fields, alignment
