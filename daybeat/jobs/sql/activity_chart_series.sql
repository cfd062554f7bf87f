WITH points AS (
    SELECT 1 AS panel, 'line' AS kind, date AS x, action AS series,
           CASE action WHEN 'like' THEN 'Like' WHEN 'message' THEN 'Message' ELSE 'View' END
               AS label,
           total_actions::DOUBLE AS value
    FROM {{daily_actions}}
    UNION ALL
    SELECT 2, 'line', date, unnest(['likes_per_user', 'views_per_user', 'messages_per_user']),
           unnest(['Likes per feed user', 'Views per feed user',
                   'Messages sent per messenger user']),
           unnest([likes_per_user, views_per_user, messages_per_user])
    FROM {{actions_per_user}}
    UNION ALL
    SELECT 3, 'stacked_bar', date::DATE, unnest(['new', 'old']), unnest(['New', 'Old']),
           unnest(["new", "old"])
    FROM {{post_freshness_wide}}
)
SELECT 'activity' AS report, *, min(x) OVER axis AS x_min, max(x) OVER axis AS x_max
FROM points
WINDOW axis AS (PARTITION BY panel)
