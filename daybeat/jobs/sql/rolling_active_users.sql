WITH days AS {{app_days}}
SELECT ends.app, ends.date,
       count(DISTINCT user_id) FILTER (ends.date = days.date) AS dau,
       count(DISTINCT user_id) FILTER (ends.date - days.date < 7) AS wau,
       count(DISTINCT user_id) AS mau,
       dau / mau AS stickiness
FROM (SELECT DISTINCT app, date FROM days) ends
JOIN days ON days.app = ends.app AND ends.date - days.date BETWEEN 0 AND 29
GROUP BY ends.app, ends.date
