SELECT DISTINCT sighting.* EXCLUDE (website, loaded_at), links.website
FROM apartment_history AS sighting LEFT JOIN {{crawl_offer_links}} AS links
    ON links.id = sighting.id AND crawl_date = '2020-10-01' AND kind = 'apartment'
