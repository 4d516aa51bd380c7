SELECT id, snapshot_date, title, lower(title) AS lower_title FROM apartment_history
