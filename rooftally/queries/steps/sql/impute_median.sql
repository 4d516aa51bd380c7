WITH measures AS (
    SELECT id, snapshot_date, built_area, usable_area, total_usable_area, construction_year,
           try_cast(regexp_extract(height_regime, '[0-9]+') AS DOUBLE) AS height_regime
    FROM apartment_history
)
SELECT id, snapshot_date,
       coalesce(COLUMNS(* EXCLUDE (id, snapshot_date)),
                median(COLUMNS(* EXCLUDE (id, snapshot_date))) OVER ())
FROM measures
