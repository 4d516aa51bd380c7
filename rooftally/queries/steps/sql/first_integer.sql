SELECT id, snapshot_date, height_regime,
       try_cast(regexp_extract(height_regime, '[0-9]+') AS DOUBLE) AS height
FROM apartment_history
