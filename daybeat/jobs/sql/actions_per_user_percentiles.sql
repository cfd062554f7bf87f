WITH counts AS (
    SELECT date, action, user_id, count(*) AS actions
    FROM {{usable_events}}
    WHERE action IN ('view', 'like', 'message')
    GROUP BY ALL
), sorted AS (
    SELECT date, action, count(*) AS users, list(actions ORDER BY actions) AS actions
    FROM counts
    GROUP BY date, action
)
SELECT date, action, users, actions[(users * 50 + 99) // 100] AS p50,
       actions[(users * 90 + 99) // 100] AS p90, actions[(users * 99 + 99) // 100] AS p99,
       actions[users] AS max_actions
FROM sorted
