SELECT current_week::VARCHAR AS current_week,
       sum(if(status = 'gone', users, 0))::BIGINT AS gone,
       sum(if(status = 'new', users, 0))::BIGINT AS "new",
       sum(if(status = 'retained', users, 0))::BIGINT AS retained
FROM {{weekly_lifecycle_feed}}
GROUP BY ALL
