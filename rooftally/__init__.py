"""Property-listing analytics on Spark: from crawled pages to cleaned histories and shortlists."""
