WITH members AS {{first_events}},
early AS (
    SELECT DISTINCT user_id, app, action, time
    FROM {{usable_events}} JOIN members USING (user_id)
    WHERE time < first_time + INTERVAL 168 HOUR
), views AS (
    SELECT * FROM early WHERE action = 'view'
), likes AS (
    SELECT * FROM early
    SEMI JOIN views ON views.user_id = early.user_id AND views.time <= early.time
    WHERE action = 'like'
), messages AS (
    SELECT * FROM early
    SEMI JOIN likes ON likes.user_id = early.user_id AND likes.time <= early.time
    WHERE app = 'message'
)
SELECT cohort_week, source, count(*) AS users,
       count(*) FILTER (user_id IN (SELECT user_id FROM views)) AS viewed,
       count(*) FILTER (user_id IN (SELECT user_id FROM likes)) AS liked,
       count(*) FILTER (user_id IN (SELECT user_id FROM messages)) AS messaged
FROM members
GROUP BY cohort_week, source
