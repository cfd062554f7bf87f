SELECT app, if(user_id IS NULL OR time IS NULL, 'quarantined', 'loaded') AS status, date,
       count(*) AS row_count, count(DISTINCT user_id) AS users, min(time) AS first_time,
       max(time) AS last_time
FROM {{log_rows}}
GROUP BY ALL
