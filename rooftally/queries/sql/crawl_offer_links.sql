SELECT crawl_date, kind, website,
       CASE WHEN len(regexp_extract_all(website, 'X[A-Z0-9]+')) = 1
            THEN regexp_extract(website, 'X[A-Z0-9]+') END AS id,
       count(DISTINCT url) AS page_count
FROM {{shown_links}} JOIN {{crawl_frontier}} USING (url)
GROUP BY crawl_date, kind, website
