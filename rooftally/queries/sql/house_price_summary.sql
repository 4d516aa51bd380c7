WITH offers AS (
    SELECT *, try_cast(regexp_extract(land_area, '[0-9]+') AS DOUBLE) AS land
    FROM house_history
    WHERE id IS NOT NULL AND snapshot_date IS NOT NULL AND total_price IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY snapshot_date DESC, total_price, land, usable_area
    )
)
SELECT floor(land / 250)::BIGINT * 250 AS land_from, count(*) AS offers,
       median(total_price) AS median_price,
       median(total_price / usable_area) FILTER (usable_area > 0) AS median_price_per_sqm
FROM offers
GROUP BY ALL
