SELECT id, snapshot_date, price, latitude, price IS NULL OR latitude IS NULL AS is_held_out
FROM apartment_history
