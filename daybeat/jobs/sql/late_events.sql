SELECT * REPLACE (if(app = 'message', 'message', action) AS action,
                  if(app = 'feed', post_id, NULL) AS post_id),
       time::DATE AS date
FROM {{first_deliveries}}
WHERE app IN ('feed', 'message') AND user_id IS NOT NULL AND time IS NOT NULL
