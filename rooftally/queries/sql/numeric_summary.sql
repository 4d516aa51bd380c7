SELECT column_name, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       median(value) AS median_value, avg(value) AS mean_value, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value, count(*) - count(value) AS null_count
FROM {{apartment_numbers}}
GROUP BY column_name
