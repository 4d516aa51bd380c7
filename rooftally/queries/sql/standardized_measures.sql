SELECT id, snapshot_date,
       (COLUMNS('^(bathrooms|kitchens|rooms|.*area|parking_spots|price)$')
        - avg(COLUMNS('^(bathrooms|kitchens|rooms|.*area|parking_spots|price)$')) OVER ())
       / nullif(stddev_samp(COLUMNS('^(bathrooms|kitchens|rooms|.*area|parking_spots|price)$'))
                OVER (), 0) AS 'z_\1'
FROM apartment_history
