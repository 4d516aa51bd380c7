WITH houses AS (SELECT * EXCLUDE (loaded_at) FROM house_history)
SELECT (row_number() OVER (ORDER BY snapshot_date, houses))::INT AS rank_no, *
FROM houses
QUALIFY rank_no <= 10
