SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY found_value DESC, id, snapshot_date)
           AS rank_no,
       found_value, id, snapshot_date
FROM (SELECT * FROM apartment_history)
UNPIVOT (found_value FOR column_name IN (bathrooms, kitchens, rooms, balconies, construction_year))
WHERE found_value > CASE column_name WHEN 'construction_year' THEN 2022 ELSE 2 END
