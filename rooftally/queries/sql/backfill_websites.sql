WITH known AS (
    SELECT DISTINCT id, snapshot_date AS source_date, website AS source_website
    FROM apartment_history WHERE website IS NOT NULL AND snapshot_date IS NOT NULL
), nearest AS (
    SELECT * FROM (SELECT DISTINCT id, snapshot_date FROM apartment_history) JOIN known USING (id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id, snapshot_date
        ORDER BY abs(snapshot_date - source_date), source_date, source_website
    )
)
SELECT id, snapshot_date, coalesce(sighting.website, source_website) AS website,
       CASE WHEN sighting.website IS NULL THEN source_date END AS source_date
FROM apartment_history AS sighting LEFT JOIN nearest USING (id, snapshot_date)
