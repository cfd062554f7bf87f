WITH days AS (
    SELECT date, count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (app = 'feed') AS readers,
           count(DISTINCT user_id) FILTER (app = 'message') AS senders
    FROM {{usable_events}}
    GROUP BY date
)
SELECT date, users - senders AS feed_only, users - readers AS message_only,
       readers + senders - users AS both_apps, users
FROM days
