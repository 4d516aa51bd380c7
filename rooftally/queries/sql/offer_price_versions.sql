WITH days AS (
    SELECT id, snapshot_date, min(total_price) AS total_price,
           lag(min(total_price)) OVER by_date AS previous_price,
           lag(snapshot_date) OVER by_date AS previous_date,
           max(snapshot_date) OVER (PARTITION BY id) AS last_date
    FROM apartment_history
    WHERE id IS NOT NULL AND snapshot_date IS NOT NULL AND total_price IS NOT NULL
    GROUP BY id, snapshot_date
    WINDOW by_date AS (PARTITION BY id ORDER BY snapshot_date)
)
SELECT id, (row_number() OVER by_date)::INT AS version_no, snapshot_date AS valid_from,
       coalesce(lead(previous_date) OVER by_date, last_date) AS last_seen,
       lead(snapshot_date) OVER by_date AS valid_to, total_price, previous_price
FROM days
WHERE total_price IS DISTINCT FROM previous_price
WINDOW by_date AS (PARTITION BY id ORDER BY snapshot_date)
