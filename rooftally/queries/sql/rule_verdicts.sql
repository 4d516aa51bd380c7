-- The table `input` with whether each row passes each of the buyer's six rules.
SELECT *, [verdict IS TRUE FOR verdict IN [
    coalesce(usable_area, built_area) > 60,
    construction_year > 2010,
    parking_spots IS NOT NULL,
    total_price < 100000,
    try_cast(regexp_extract(height_regime, '[0-9]+') AS DOUBLE) - floor < 3,
    NOT regexp_matches(website, 'baciu|apahida|floresti|becas|exterior|sopor|sannicoara')
]] AS passes
FROM input
