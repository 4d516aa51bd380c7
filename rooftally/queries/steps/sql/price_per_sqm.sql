SELECT id, snapshot_date, total_price, usable_area,
       total_price / nullif(usable_area, 0) AS price_per_sqm
FROM apartment_history
