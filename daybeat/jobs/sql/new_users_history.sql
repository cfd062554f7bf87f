SELECT reg_date, source, count(DISTINCT user_id) AS new_users
FROM {{usable_events}} JOIN {{registrations}} USING (user_id)
GROUP BY ALL
