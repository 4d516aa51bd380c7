-- The rows of the table `input` whose counts and year are plausible or missing.
SELECT * FROM input
WHERE (bathrooms > 6 OR kitchens >= 3 OR rooms > 15 OR construction_year >= 2022) IS NOT TRUE
