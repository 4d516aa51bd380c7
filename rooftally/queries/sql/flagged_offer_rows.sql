SELECT * EXCLUDE (loaded_at)
FROM apartment_history
WHERE balconies > 2 AND id IN (SELECT id FROM corrections)
