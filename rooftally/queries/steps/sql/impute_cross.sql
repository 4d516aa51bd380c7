SELECT id, snapshot_date,
       coalesce(tidy.compartments, CASE WHEN tidy.comfort IN ('lux', '1') THEN 'decomandat'
                                        WHEN tidy.comfort = '2' THEN 'semidecomandat'
                                        WHEN tidy.comfort = '3' THEN 'nedecomandat' END)
           AS compartments,
       coalesce(tidy.comfort, CASE tidy.compartments WHEN 'decomandat' THEN '1'
                                   WHEN 'semidecomandat' THEN '2' WHEN 'nedecomandat' THEN '3' END)
           AS comfort
FROM {{tidy_categories}} AS tidy
