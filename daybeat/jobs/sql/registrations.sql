SELECT user_id, min(date) AS reg_date FROM {{usable_events}} GROUP BY user_id
