SELECT post_id, min(date) AS first_date
FROM {{usable_events}}
WHERE post_id IS NOT NULL
GROUP BY post_id
