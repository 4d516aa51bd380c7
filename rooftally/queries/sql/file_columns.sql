-- The snapshot column behind each field of each accepted file.
SELECT file_path, header_fields, alignment, names.column_no,
       CASE alignment WHEN 'by_name' THEN names.column_name ELSE usual.column_name END AS column_name
FROM {{header_names}} AS names
JOIN {{file_alignments}} USING (file_path)
JOIN (SELECT DISTINCT kind, column_no, column_name FROM csv_headers) AS usual
  ON usual.kind = names.kind
 AND usual.column_no = names.column_no + (header_fields = 24 AND names.column_no >= 22)::INT
WHERE alignment IN ('by_name', 'by_position')
