SELECT search_id, page_no, kind, url FROM {{crawl_frontier}}
