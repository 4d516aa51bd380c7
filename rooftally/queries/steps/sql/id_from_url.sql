SELECT id, snapshot_date, website,
       CASE WHEN len(regexp_extract_all(website, 'X[A-Z0-9]+')) = 1
            THEN regexp_extract(website, 'X[A-Z0-9]+') END AS link_id
FROM apartment_history
