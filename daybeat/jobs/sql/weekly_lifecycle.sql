SELECT app, current_week, previous_week, status, sum(if(status = 'gone', -1, 1))::BIGINT AS users
FROM {{user_week_status}}
GROUP BY ALL
