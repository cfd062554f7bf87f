SELECT max(date) AS last_day, max(date) - 6 AS week_start, max(date) - 7 AS week_ago,
       max(date) - 13 AS prev_week_start
FROM {{reported_events}}
