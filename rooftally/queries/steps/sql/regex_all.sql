SELECT id, snapshot_date, height_regime, (generate_subscripts(numbers, 1) - 1)::INT AS place,
       unnest(numbers) AS number
FROM (SELECT *, regexp_extract_all(height_regime, '[0-9]+') AS numbers FROM apartment_history)
