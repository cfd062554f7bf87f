SELECT date, action, count(*) AS total_actions,
       count(*) FILTER (received_at < date + INTERVAL 35 HOUR) AS on_time,
       total_actions - on_time AS late
FROM {{late_events}}
GROUP BY date, action
