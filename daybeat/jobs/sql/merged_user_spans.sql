SELECT user_id, min(date) AS reg_date, max(date) AS last_date,
       min(date) FILTER (event_key IS NULL) AS logged_reg_date
FROM (FROM {{usable_events}} UNION ALL BY NAME FROM {{late_events}})
GROUP BY user_id
