SELECT (rank() OVER (ORDER BY usable_area DESC))::INT AS rank_no,
       id, snapshot_date, usable_area, built_area
FROM apartment_history
WHERE usable_area IS NOT NULL
QUALIFY rank_no <= 10
