WITH days AS (
    SELECT date,
           count(DISTINCT user_id) FILTER (app = 'feed') AS readers,
           count(DISTINCT user_id) FILTER (app = 'message') AS senders,
           count(*) FILTER (action = 'like') AS likes,
           count(*) FILTER (action = 'view') AS views,
           count(*) FILTER (app = 'message') AS messages
    FROM {{reported_events}}
    GROUP BY date
)
SELECT date, likes / readers AS likes_per_user, views / readers AS views_per_user,
       messages / greatest(senders, 1) AS messages_per_user
FROM days
WHERE readers > 0
