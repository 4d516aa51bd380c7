SELECT id, snapshot_date, height_regime, floor,
       try_cast(regexp_extract(height_regime, '[0-9]+') AS DOUBLE) - floor AS floor_position
FROM apartment_history
