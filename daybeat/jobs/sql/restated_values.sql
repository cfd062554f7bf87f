WITH versions AS (
    SELECT unnest(['before', 'after']) AS version, * FROM {{known_events}}
    UNION ALL BY NAME
    SELECT 'after' AS version, * FROM {{late_events}} WHERE date <= {{report_date}}
), dated AS (
    SELECT *, min(date) OVER (PARTITION BY version, user_id) AS reg_date,
           min(date) OVER (PARTITION BY version, post_id) AS first_date
    FROM versions
), figures (version, table_name, date, series, value) AS (
    SELECT version, 'dau_by_app', date, app, count(DISTINCT user_id) FROM dated GROUP BY ALL
    UNION ALL
    SELECT version, 'new_users_by_source', reg_date, source, count(DISTINCT user_id)
    FROM dated GROUP BY ALL
    UNION ALL
    SELECT version, 'daily_actions', date, action, count(*) FROM dated GROUP BY ALL
    UNION ALL
    SELECT version, 'post_freshness_wide', date, 'new',
           count(DISTINCT post_id) FILTER (date = first_date)
    FROM dated WHERE post_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT version, 'post_freshness_wide', date, 'old',
           count(DISTINCT post_id) FILTER (date > first_date)
    FROM dated WHERE post_id IS NOT NULL GROUP BY ALL
)
SELECT table_name, date, series, max(value) FILTER (version = 'before') AS value_before,
       max(value) FILTER (version = 'after') AS value_after
FROM figures
WHERE {{report_date}} - date BETWEEN 1 AND 31
GROUP BY ALL
HAVING value_before IS DISTINCT FROM value_after
