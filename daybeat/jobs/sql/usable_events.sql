SELECT * FROM {{log_rows}} WHERE user_id IS NOT NULL AND time IS NOT NULL
