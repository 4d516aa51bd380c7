WITH texts AS (SELECT COLUMNS(* EXCLUDE (missing_count))::VARCHAR FROM {{drop_sparse_rows}})
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       null_count / row_count AS null_share, 10 * null_count <= 3 * row_count AS is_kept
FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
