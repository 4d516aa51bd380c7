SELECT file_path, record_no, column_name, text AS raw_value
FROM {{file_values}}
WHERE kind = 'apartment' AND text IS NOT NULL
  AND column_name NOT IN ('id', 'title', 'compartments', 'comfort', 'height_regime', 'structure',
                          'building_type', 'vat', 'website')
  AND CASE column_name WHEN 'snapshot_date' THEN day IS NULL ELSE number IS NULL END
