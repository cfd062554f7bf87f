SELECT app, date, user_id, source, action, count(*) AS events
FROM (FROM {{usable_events}} UNION ALL BY NAME FROM {{late_events}})
GROUP BY ALL
