SELECT date, app, count(DISTINCT user_id) AS users FROM {{usable_events}} GROUP BY ALL
