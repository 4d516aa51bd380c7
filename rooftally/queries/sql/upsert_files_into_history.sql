WITH delivery AS (
    SELECT * EXCLUDE (file_path, file_date) FROM {{apartment_file_rows}}
    WHERE id IS NOT NULL AND snapshot_date IS NOT NULL
)
SELECT * EXCLUDE (loaded_at), 'kept' AS origin
FROM apartment_history ANTI JOIN delivery USING (id, snapshot_date)
UNION ALL
SELECT *, 'replaced' FROM delivery SEMI JOIN apartment_history USING (id, snapshot_date)
UNION ALL
SELECT *, 'inserted' FROM delivery ANTI JOIN apartment_history USING (id, snapshot_date)
