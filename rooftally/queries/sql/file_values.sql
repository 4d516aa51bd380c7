-- Every field of every accepted record as text, as a number and as a date.
WITH cells AS (
    SELECT file_path, record_no, kind, file_date, column_name,
           nullif(nullif(fields[column_no], ''), 'NA') AS text
    FROM {{record_fields}} JOIN {{file_columns}} USING (file_path)
    WHERE record_no > 1 AND len(fields) = header_fields
), trimmed AS (
    SELECT *, trim(text, e' \t\r\n') AS bare FROM cells
)
SELECT * EXCLUDE (bare),
       CASE WHEN regexp_full_match(bare, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
            THEN try_cast(bare AS DOUBLE) END AS number,
       CASE WHEN regexp_full_match(bare, '\d{4}[-/.]\d\d?[-/.]\d\d?')
            THEN try_strptime(translate(bare, '/.', '--'), '%Y-%m-%d')
            WHEN regexp_full_match(bare, '\d\d?[-/.]\d\d?[-/.]\d{4}')
            THEN try_strptime(translate(bare, '/.', '--'), '%d-%m-%Y') END::DATE AS day
FROM trimmed
