WITH views AS (
    SELECT DISTINCT user_id, post_id, time
    FROM {{usable_events}}
    WHERE action = 'view' AND post_id IS NOT NULL
), judged AS (
    SELECT time, EXISTS (
        FROM feed_actions liked
        WHERE liked.action = 'like'
          AND liked.user_id = views.user_id AND liked.post_id = views.post_id
          AND liked.time BETWEEN views.time AND views.time + INTERVAL 10 MINUTE
    ) AS converted
    FROM views
)
SELECT date_trunc('hour', time) AS hour_start, count(*) AS views,
       count(*) FILTER (converted) AS converted_views, converted_views / count(*) AS "conversion"
FROM judged
GROUP BY hour_start
