WITH active AS (
    SELECT DISTINCT app, user_id, date_trunc('week', date)::DATE AS current_week, true AS is_active
    FROM {{known_events}}
), shifted AS (
    SELECT app, user_id, current_week + 7 AS current_week, true AS was_active FROM active
)
SELECT app, user_id, current_week, current_week - 7 AS previous_week,
       CASE WHEN is_active AND was_active THEN 'retained' WHEN is_active THEN 'new' ELSE 'gone' END
           AS status
FROM active FULL JOIN shifted USING (app, user_id, current_week)
WHERE current_week <= {{report_date}}
