SELECT column_name, median(value) AS median_value, avg(value) AS mean_value,
       stddev_samp(value) AS sd_value
FROM {{apartment_numbers}}
GROUP BY column_name
