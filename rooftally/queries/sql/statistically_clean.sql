-- The table `input` filled, without held-out rows and outliers, and with its categories ranked.
WITH filled AS MATERIALIZED {{filled_numbers}}
SELECT * FROM (
    WITH input AS (
        SELECT * EXCLUDE (row_no) FROM filled
        WHERE row_no NOT IN (SELECT row_no FROM {{three_sigma_verdicts}} WHERE fails)
    )
    SELECT * FROM {{reconciled_categories}}
)
