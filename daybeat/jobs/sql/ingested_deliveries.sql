SELECT event_key, delivery_id, received_at,
       CASE WHEN app IS NULL OR app NOT IN ('feed', 'message') THEN 'unknown_app'
            WHEN user_id IS NULL OR time IS NULL THEN 'missing_key'
            ELSE 'accepted' END AS status,
       app, user_id, post_id, receiver_id, action, time, source
FROM {{first_deliveries}}
