SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY found_value DESC, id, snapshot_date)
           AS rank_no,
       found_value, id, snapshot_date
FROM (SELECT * FROM house_history)
UNPIVOT (found_value FOR column_name IN (bathrooms, kitchens, rooms, construction_year))
WHERE CASE column_name WHEN 'bathrooms' THEN found_value > 6 WHEN 'kitchens' THEN found_value >= 3
          WHEN 'rooms' THEN found_value > 15 ELSE found_value >= 2022 END
