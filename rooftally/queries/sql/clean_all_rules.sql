WITH dense AS (
    WITH input AS (SELECT * EXCLUDE (website, correction_id) FROM {{apply_corrections}})
    SELECT * EXCLUDE (missing_count) FROM {{dense_rows}}
), plausible AS (
    WITH input AS (SELECT * FROM dense) SELECT * FROM {{within_bounds}}
), typed AS (
    WITH input AS (SELECT * FROM plausible) SELECT * EXCLUDE (rule_no) FROM {{typed_by_rules}}
), completed AS (
    WITH input AS (SELECT * FROM typed) SELECT * FROM {{filled_with_modes}}
), filled AS MATERIALIZED (
    WITH input AS (SELECT * FROM completed) SELECT * FROM {{filled_numbers}}
), input AS (
    SELECT * EXCLUDE (row_no) FROM filled
    WHERE row_no NOT IN (
        SELECT row_no FROM {{three_sigma_verdicts}}
        WHERE fails AND column_name IN ('bathrooms', 'kitchens', 'rooms', 'built_area', 'usable_area',
                                        'total_usable_area', 'parking_spots', 'price')
    )
)
SELECT * FROM {{reconciled_categories}}
