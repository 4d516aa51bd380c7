WITH numbers AS (
    SELECT * EXCLUDE (title, compartments, comfort, height_regime, structure, building_type, vat,
                      website, loaded_at)
             RENAME (id AS _id, snapshot_date AS _date)
    FROM apartment_history
)
SELECT _id AS id, _date AS snapshot_date,
       (COLUMNS('^[a-z].*') - avg(COLUMNS('^[a-z].*')) OVER ())
           / nullif(stddev_samp(COLUMNS('^[a-z].*')) OVER (), 0) AS 'z_\0'
FROM numbers
