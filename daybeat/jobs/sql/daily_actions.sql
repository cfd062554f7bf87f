SELECT date, action, count(*) AS total_actions FROM {{reported_events}} GROUP BY ALL
