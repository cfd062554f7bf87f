WITH sent AS (
    SELECT least(user_id, receiver_id) AS user_a, greatest(user_id, receiver_id) AS user_b,
           user_id, time
    FROM message_actions
    WHERE user_id <> receiver_id AND time IS NOT NULL
), answered AS (
    SELECT *, if(user_id <> lag(user_id) OVER thread,
                 date_diff('microsecond', lag(time) OVER thread, time), NULL) AS wait
    FROM sent
    WINDOW thread AS (PARTITION BY user_a, user_b ORDER BY time, user_id)
)
SELECT user_a, user_b, count(*) FILTER (user_id = user_a) AS a_to_b,
       count(*) FILTER (user_id = user_b) AS b_to_a, min(time) AS first_time,
       max(time) AS last_time, count(wait) AS replies, avg(wait) / 1e6 AS mean_reply_seconds
FROM answered
GROUP BY ALL
