WITH dau AS {{dau_by_app}},
apps AS (SELECT unnest(['feed', 'message']) AS app, last_day, week_ago FROM {{report_dates}})
SELECT apps.*, latest.users, earlier.users AS users_week_ago,
       round_even((latest.users / earlier.users - 1) * 100 * 10, 0) / 10 + 0.0 AS change_pct
FROM apps
LEFT JOIN dau latest ON latest.app = apps.app AND latest.date = last_day
LEFT JOIN dau earlier ON earlier.app = apps.app AND earlier.date = week_ago
