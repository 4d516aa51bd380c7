WITH online AS (
    SELECT DISTINCT id, week_start, dense_rank() OVER (ORDER BY week_start) AS week_no
    FROM {{sightings_by_week}} WHERE id IS NOT NULL
), offers AS (
    SELECT *, list(week_no) OVER (PARTITION BY id) AS weeks FROM online
)
SELECT week_start, count(*) AS online_offers,
       count(*) FILTER (week_no = list_min(weeks)) AS new_offers,
       count(*) FILTER (list_contains(weeks, week_no - 1)) AS staying_offers,
       count(*) FILTER (week_no > list_min(weeks) AND NOT list_contains(weeks, week_no - 1))
           AS returned_offers,
       lag(count(*) FILTER (NOT list_contains(weeks, week_no + 1)), 1, 0) OVER (ORDER BY week_start)
           AS gone_offers
FROM offers
GROUP BY week_start
