SELECT id, snapshot_date, website
FROM apartment_history
WHERE NOT regexp_matches(website, 'baciu|apahida|floresti|becas|exterior|sopor|sannicoara')
