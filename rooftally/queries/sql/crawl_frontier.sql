WITH plan AS (SELECT *, unnest(range(1, max_pages + 1))::INT AS page_no FROM searches)
SELECT search_id, page_no, kind, url_prefix || page_no AS url,
       count(DISTINCT capture_id) AS captures,
       max(crawl_date) FILTER (html IS NOT NULL) AS last_crawl_date
FROM plan LEFT JOIN result_pages ON result_pages.url = url_prefix || page_no
GROUP BY search_id, page_no, kind, url_prefix
