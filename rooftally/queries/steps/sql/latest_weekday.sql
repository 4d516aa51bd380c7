SELECT id, snapshot_date, snapshot_date - ((isodow(snapshot_date) + 5) % 7)::INT AS week_start
FROM apartment_history
