WITH marked AS (
    SELECT *, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) AS pause
    FROM {{usable_events}}
    WHERE app = 'feed'
), started AS (
    SELECT *, max(time) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY time) AS start_time
    FROM marked
)
SELECT user_id, start_time, max(time) AS end_time, count(*) AS events,
       count(*) FILTER (action = 'like') AS likes
FROM started
GROUP BY ALL
