SELECT url, capture_id, crawl_date, fetched_at, html, kind
FROM result_pages JOIN (SELECT DISTINCT url, kind FROM {{page_frontier}}) USING (url)
