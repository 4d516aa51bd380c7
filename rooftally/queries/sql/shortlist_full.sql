WITH latest AS (
    SELECT DISTINCT * EXCLUDE (website, file_path)
        REPLACE (coalesce(usable_area, built_area) AS usable_area)
    FROM {{apartment_file_rows}}
    WHERE file_date = '2020-09-29'
), input AS (
    SELECT latest.*, website, total_price / usable_area AS price_per_sqm
    FROM latest JOIN {{crawl_offer_links}} USING (id)
    WHERE crawl_date = '2020-10-01' AND kind = 'apartment'
)
SELECT row_number() OVER (ORDER BY price_per_sqm, id, website, compartments, floor, bathrooms,
                                   usable_area, construction_year, total_price) AS rank_no,
       id, compartments, floor, bathrooms, usable_area, construction_year, total_price,
       price_per_sqm, website
FROM {{rule_verdicts}}
WHERE list_bool_and(passes)
