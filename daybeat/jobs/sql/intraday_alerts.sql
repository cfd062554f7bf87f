WITH hours AS (
    SELECT unnest(['feed', 'message']) AS app, {{report_date}} - to_hours(back) AS hour_start
    FROM generate_series(1, 38 * 24) steps (back)
), counted AS (
    SELECT hours.app, hour_start, count(DISTINCT user_id) AS users
    FROM hours
    LEFT JOIN {{usable_events}} events
      ON events.app = hours.app AND date_trunc('hour', time) = hour_start
    GROUP BY ALL
), compared AS (
    SELECT own.*, quantile_disc(past.users, 0.5) AS baseline
    FROM counted own
    JOIN counted past
      ON past.app = own.app AND hour(past.hour_start) = hour(own.hour_start)
     AND own.hour_start::DATE - past.hour_start::DATE BETWEEN 1 AND 7
    WHERE {{report_date}} - own.hour_start::DATE <= 31
    GROUP BY ALL
)
SELECT *, CASE WHEN users < baseline / 2 THEN 'drop' WHEN users > baseline * 2 THEN 'spike'
               ELSE 'none' END AS alert
FROM compared
