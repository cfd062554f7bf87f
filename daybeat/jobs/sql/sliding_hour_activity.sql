WITH spread AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, time) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM {{usable_events}}
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS events,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (app = 'message') AS messages, likes / nullif(views, 0) AS like_rate
FROM spread
GROUP BY window_start
