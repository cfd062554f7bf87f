WITH logged AS {{log_rows}}
SELECT app, date, count(*) AS row_count, count(*) - count(DISTINCT logged) AS repeated_rows,
       count(*) - count(user_id) AS null_user,
       count(*) - count(post_id) - count(receiver_id) AS null_target,
       count(*) - count(*) FILTER (action IN ('view', 'like') OR app = 'message') AS unknown_action,
       count(*) - count(*) FILTER (source IN ('organic', 'ads')) AS unknown_source,
       count(*) - count(*) FILTER (os IN ('Android', 'iOS')) AS unknown_os
FROM logged
GROUP BY app, date
