SELECT capture_id, crawl_date AS snapshot_date, fetched_at, url AS website FROM offer_pages
