-- The links on each result capture. Patterns suffice for the markup that the site's pages use.
WITH tags AS (
    SELECT * EXCLUDE (html), unnest(regexp_extract_all(
        regexp_replace(html, '(?is)<!--.*?(-->|$)|<script.*?(</script>|$)', '', 'g'), '<[^<>]+>'
    )) AS tag
    FROM result_pages
)
SELECT * EXCLUDE (tag), replace(
    trim(regexp_extract(tag, '(?i)\shref=("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"'''), '&amp;', '&'
) AS website
FROM tags
WHERE regexp_matches(tag, '\s(?i:itemprop)=("name"|''name''|name[\s>])')
  AND regexp_matches(tag, '(?i)\shref=')
