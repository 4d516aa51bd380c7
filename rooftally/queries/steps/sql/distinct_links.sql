SELECT DISTINCT website FROM {{shown_links}}
