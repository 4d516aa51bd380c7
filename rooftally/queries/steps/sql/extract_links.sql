SELECT DISTINCT capture_id, website FROM {{shown_links}}
