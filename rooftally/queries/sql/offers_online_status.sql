WITH latest AS (
    SELECT DISTINCT * EXCLUDE (file_path, file_date)
        REPLACE (coalesce(usable_area, built_area) AS usable_area, NULL AS website)
    FROM {{apartment_file_rows}}
    WHERE file_date = '2020-09-29'
)
SELECT latest.* REPLACE (links.website AS website), links.website IS NOT NULL AS is_online
FROM latest LEFT JOIN {{crawl_offer_links}} AS links
    ON links.id = latest.id AND crawl_date = '2020-10-01' AND kind = 'apartment'
