WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', date)::DATE AS current_week,
           date_trunc('week', date) = date_trunc('week', reg_date) AS is_first
    FROM {{known_events}} JOIN {{registrations}} USING (user_id)
), shifted AS (
    SELECT user_id, current_week + 7 AS current_week, true AS was_active FROM active
)
SELECT current_week,
       count(*) FILTER (is_first) AS first_timers,
       count(*) FILTER (NOT is_first AND was_active IS NULL) AS returned,
       count(is_first) FILTER (was_active) AS retained,
       -count(*) FILTER (is_first IS NULL) AS gone,
       (first_timers + returned) / nullif(-gone, 0) AS quick_ratio
FROM active FULL JOIN shifted USING (user_id, current_week)
WHERE current_week <= {{report_date}}
GROUP BY current_week
