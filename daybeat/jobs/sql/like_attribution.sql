WITH likes AS (
    SELECT user_id, post_id, time AS like_time, count(*) AS likes
    FROM {{usable_events}}
    WHERE action = 'like' AND post_id IS NOT NULL
    GROUP BY ALL
)
SELECT likes.*, max(seen.time) AS view_time,
       date_diff('microsecond', view_time, like_time) / 1e6 AS delay_seconds
FROM likes
LEFT JOIN (SELECT * FROM feed_actions WHERE action = 'view') seen
  ON seen.user_id = likes.user_id AND seen.post_id = likes.post_id AND seen.time <= like_time
GROUP BY likes.user_id, likes.post_id, like_time, likes.likes
