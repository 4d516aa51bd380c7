WITH titles AS (
    SELECT title FROM apartment_history WHERE building_type IS NULL AND title IS NOT NULL
), words AS (
    SELECT unnest(list_distinct(regexp_extract_all(lower(title), '\pL+'))) AS word FROM titles
)
SELECT word, count(*) AS estimated_rows
FROM words
GROUP BY word
HAVING 100 * count(*) >= (SELECT count(*) FROM titles)
