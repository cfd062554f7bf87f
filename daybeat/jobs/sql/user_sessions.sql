WITH marked AS (
    SELECT *, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) AS pause
    FROM {{usable_events}}
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY time) AS session_no
    FROM marked
)
SELECT user_id, session_no, min(time) AS start_time, max(time) AS end_time, count(*) AS events,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (app = 'message') AS messages
FROM numbered
GROUP BY ALL
