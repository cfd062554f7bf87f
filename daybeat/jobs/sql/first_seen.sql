SELECT 'user' AS entity, user_id AS entity_id, date, reg_date AS first_date,
       date - reg_date AS age_days
FROM {{known_events}} JOIN {{registrations}} USING (user_id)
UNION
SELECT 'post', post_id, date, first_date, date - first_date
FROM {{known_events}} JOIN {{post_births}} USING (post_id)
