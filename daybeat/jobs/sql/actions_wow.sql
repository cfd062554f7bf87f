WITH totals AS {{daily_actions}},
rates AS (
    SELECT date, unnest(['like', 'view', 'message']) AS action,
           unnest([likes_per_user, views_per_user, messages_per_user]) AS rate
    FROM {{actions_per_user}}
), wanted AS (
    SELECT unnest(['like', 'view', 'message']) AS action, last_day, week_ago FROM {{report_dates}}
)
SELECT wanted.*, t1.total_actions AS total, t0.total_actions AS total_week_ago,
       round_even(r1.rate * 10, 0) / 10 AS per_user,
       round_even(r0.rate * 10, 0) / 10 AS per_user_week_ago,
       round_even((t1.total_actions / t0.total_actions - 1) * 100 * 10, 0) / 10 + 0.0 AS change_pct
FROM wanted
LEFT JOIN totals t1 ON t1.action = wanted.action AND t1.date = last_day
LEFT JOIN totals t0 ON t0.action = wanted.action AND t0.date = week_ago
LEFT JOIN rates r1 ON r1.action = wanted.action AND r1.date = last_day
LEFT JOIN rates r0 ON r0.action = wanted.action AND r0.date = week_ago
