WITH bursts AS (
    SELECT user_id, time,
           count(*) OVER (
               PARTITION BY user_id ORDER BY epoch_us(time)
               RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
           ) AS burst,
           count(*) OVER (PARTITION BY user_id) AS events, count(*) OVER () AS all_events
    FROM {{usable_events}}
)
SELECT DISTINCT ON (user_id) user_id, burst AS peak_events, time AS peak_time, events,
       events / all_events AS event_share
FROM bursts
WHERE burst >= 20
ORDER BY user_id, burst DESC, time
