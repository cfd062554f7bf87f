SELECT date, app, count(DISTINCT user_id) AS users FROM {{reported_events}} GROUP BY ALL
