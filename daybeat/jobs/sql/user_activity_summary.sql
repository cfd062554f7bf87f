WITH events AS {{usable_events}},
days AS (SELECT DISTINCT user_id, date FROM events),
streak_starts AS (SELECT * FROM days EXCEPT SELECT user_id, date + 1 FROM days),
streaks AS (
    SELECT days.user_id, max(days.date - starts.date) + 1 AS longest_streak
    FROM days ASOF JOIN streak_starts starts
      ON days.user_id = starts.user_id AND days.date >= starts.date
    GROUP BY days.user_id
), inboxes AS (
    SELECT receiver_id AS user_id, count(*) AS received FROM events GROUP BY receiver_id
)
SELECT user_id, min(time) AS first_time, max(time) AS last_time,
       count(DISTINCT date) AS active_days, longest_streak,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       count(DISTINCT post_id) AS posts, count(*) FILTER (app = 'message') AS messages_sent,
       count(DISTINCT receiver_id) AS contacts, ifnull(received, 0) AS messages_received
FROM events JOIN streaks USING (user_id) LEFT JOIN inboxes USING (user_id)
GROUP BY user_id, longest_streak, received
