-- Each user's active days per app, and once more for the whole product.
SELECT DISTINCT unnest([app, 'all']) AS app, user_id, date FROM {{usable_events}}
