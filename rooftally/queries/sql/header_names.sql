WITH names AS (
    SELECT file_path, kind, file_date, unnest(fields) AS header_name,
           generate_subscripts(fields, 1)::INT AS column_no
    FROM {{record_fields}}
    WHERE record_no = 1
), keyed AS (
    SELECT *, regexp_replace(lower(header_name), '[^\pL\p{Nd}]', '', 'g') AS key FROM names
), meanings AS (
    SELECT DISTINCT kind, column_name, regexp_replace(lower(header_name), '[^\pL\p{Nd}]', '', 'g') AS key
    FROM csv_headers
)
SELECT * FROM keyed LEFT JOIN meanings USING (kind, key)
