SELECT * FROM {{tidy_categories}}
