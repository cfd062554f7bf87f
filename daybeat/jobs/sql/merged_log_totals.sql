SELECT app, date, count(*) AS row_count, count(event_key) AS added_rows,
       count(DISTINCT user_id) AS users
FROM (FROM {{log_rows}} UNION ALL BY NAME FROM {{late_events}})
GROUP BY ALL
