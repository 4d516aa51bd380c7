SELECT id, snapshot_date, website,
       CASE WHEN len(split(website, '/')) >= 7
            THEN lower(array_to_string(split(website, '/')[5:6], '/')) END AS place
FROM apartment_history
