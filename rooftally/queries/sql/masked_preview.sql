WITH masked AS (
    SELECT * EXCLUDE (website, loaded_at) REPLACE ('Lorem Ipsum' AS title) FROM apartment_history
)
SELECT (row_number() OVER (ORDER BY snapshot_date, masked))::INT AS rank_no, *
FROM masked
QUALIFY rank_no <= 10
