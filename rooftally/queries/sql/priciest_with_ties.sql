SELECT (rank() OVER (ORDER BY total_price DESC))::INT AS rank_no,
       id, snapshot_date, usable_area, total_price
FROM apartment_history
WHERE total_price IS NOT NULL
QUALIFY rank_no <= 10
