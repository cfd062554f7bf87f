SELECT DISTINCT app, date, user_id, source FROM {{known_events}}
