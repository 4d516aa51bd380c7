SELECT id, snapshot_date, title, balconies
FROM apartment_history
WHERE balconies > 2 AND id IN (SELECT id FROM corrections WHERE balconies IS NULL)
