SELECT date, if(date = first_date, 'new', 'old') AS "type", count(DISTINCT post_id) AS posts
FROM {{usable_events}} JOIN {{post_births}} USING (post_id)
GROUP BY ALL
