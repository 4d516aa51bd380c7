SELECT count(*) AS row_count,
       count(*) FILTER (compartments IS NULL) AS compartments_missing,
       count(*) FILTER (comfort IS NULL) AS comfort_missing,
       count(*) FILTER (compartments IS NULL AND coalesce(comfort, '') NOT IN ('lux', '1', '2', '3'))
           AS compartments_unresolved,
       count(*) FILTER (comfort IS NULL AND coalesce(compartments, '')
                        NOT IN ('decomandat', 'semidecomandat', 'nedecomandat'))
           AS comfort_unresolved
FROM {{tidy_categories}}
