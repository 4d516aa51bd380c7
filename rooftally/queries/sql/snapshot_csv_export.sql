SELECT CASE WHEN COLUMNS(* EXCLUDE (loaded_at))::VARCHAR NOT IN ('', 'NA')
            THEN COLUMNS(* EXCLUDE (loaded_at)) END
FROM apartment_history
WHERE snapshot_date IS NOT NULL
