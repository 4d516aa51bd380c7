WITH sightings AS {{both_kinds_by_week}},
weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM sightings
), calendar AS (
    SELECT unnest(['apartment', 'house']) AS kind, week_start FROM weeks
)
SELECT kind, week_start, count(snapshot_date) AS row_count,
       count(*) FILTER (snapshot_date <> week_start) AS off_day_rows,
       count(*) FILTER (loaded_at::DATE - snapshot_date > 1) AS late_rows,
       max(CASE WHEN count(snapshot_date) > 0 THEN week_start END)
           OVER (PARTITION BY kind ORDER BY week_start) AS latest_filled_week
FROM calendar LEFT JOIN sightings USING (kind, week_start)
GROUP BY kind, week_start
