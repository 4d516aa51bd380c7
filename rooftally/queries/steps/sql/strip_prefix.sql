SELECT id, snapshot_date, website, regexp_replace(website, '^https?://[^/]*', '') AS path
FROM apartment_history
