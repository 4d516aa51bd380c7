WITH input AS (SELECT * FROM apartment_history),
filled AS MATERIALIZED {{filled_numbers}},
verdicts AS (
    SELECT *, count(*) FILTER (fails) OVER (PARTITION BY row_no) AS failures
    FROM {{three_sigma_verdicts}}
)
SELECT column_name, min(mean_value) AS mean_value, min(sd_value) AS sd_value,
       count(*) FILTER (fails) AS rows_failing,
       count(*) FILTER (fails AND failures = 1) AS rows_failing_alone
FROM verdicts
GROUP BY column_name
