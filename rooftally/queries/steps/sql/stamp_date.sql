SELECT id, snapshot_date, DATE '2020-10-01' AS run_date, (run_date - snapshot_date)::INT AS age_days
FROM apartment_history
