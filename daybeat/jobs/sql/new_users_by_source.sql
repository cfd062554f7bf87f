SELECT reg_date, source, count(DISTINCT user_id) AS new_users
FROM {{known_events}} JOIN {{registrations}} USING (user_id)
WHERE {{report_date}} - reg_date BETWEEN 1 AND 31
GROUP BY ALL
