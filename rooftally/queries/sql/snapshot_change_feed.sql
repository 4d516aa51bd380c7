WITH seen AS (
    SELECT snapshot_date - ((isodow(snapshot_date) + 5) % 7)::INTEGER AS week_start,
           * EXCLUDE (snapshot_date, loaded_at)
    FROM apartment_history
    WHERE snapshot_date IS NOT NULL
), weeks AS (
    SELECT week_start, lead(week_start) OVER (ORDER BY week_start) AS next_week
    FROM (SELECT DISTINCT week_start FROM seen)
), earlier AS (
    SELECT seen.* REPLACE (next_week AS week_start)
    FROM seen JOIN weeks ON seen.week_start = weeks.week_start
    WHERE next_week IS NOT NULL
), changes AS (
    SELECT *, count(*) AS delta FROM (FROM seen EXCEPT ALL FROM earlier) GROUP BY ALL
    UNION ALL
    SELECT *, -count(*) AS delta FROM (FROM earlier EXCEPT ALL FROM seen) GROUP BY ALL
)
SELECT *, CASE
    WHEN id IS NULL THEN NULL
    WHEN NOT EXISTS (FROM earlier e WHERE e.id = c.id AND e.week_start = c.week_start) THEN 'listed'
    WHEN NOT EXISTS (FROM seen s WHERE s.id = c.id AND s.week_start = c.week_start) THEN 'delisted'
    ELSE 'edited'
END AS change_type
FROM changes c
