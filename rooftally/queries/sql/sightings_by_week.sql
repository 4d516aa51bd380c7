-- The dated apartment sightings with the latest Tuesday on or before their date.
SELECT *, snapshot_date - ((isodow(snapshot_date) + 5) % 7)::INT AS week_start
FROM apartment_history
WHERE snapshot_date IS NOT NULL
