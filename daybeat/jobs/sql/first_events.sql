SELECT DISTINCT ON (user_id) user_id, time AS first_time,
       date_trunc('week', time)::DATE AS cohort_week, source
FROM {{usable_events}}
ORDER BY user_id, time, source NULLS LAST
