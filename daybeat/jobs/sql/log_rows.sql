-- Every row of both logs.
SELECT 'feed' AS app, time::DATE AS date, * FROM feed_actions
UNION ALL BY NAME
SELECT 'message' AS app, time::DATE AS date, 'message' AS action, * FROM message_actions
