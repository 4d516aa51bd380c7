SELECT * FROM {{impute_cross}} WHERE comfort IS NULL
