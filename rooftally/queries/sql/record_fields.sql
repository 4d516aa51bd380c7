-- Every CSV record as a list of unquoted fields, with what its file's name says.
SELECT file_path, record_no, arrived_at,
       CASE WHEN contains(split_part(file_path, '/', -1), 'Apartamente') THEN 'apartment'
            WHEN contains(split_part(file_path, '/', -1), 'Case') THEN 'house' END AS kind,
       try_cast(replace(regexp_extract(file_path, '(\d{4}[-_]\d\d?[-_]\d\d?)\.csv$', 1), '_', '-')
                AS DATE) AS file_date,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM snapshot_records
