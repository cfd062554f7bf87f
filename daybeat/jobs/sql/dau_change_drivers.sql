WITH segments AS (
    SELECT app, country, city, os,
           count(DISTINCT user_id) FILTER (date = last_day) AS users,
           count(DISTINCT user_id) FILTER (date = week_ago) AS users_week_ago,
           users - users_week_ago AS change
    FROM {{reported_events}} JOIN {{report_dates}} ON date IN (last_day, week_ago)
    GROUP BY app, country, city, os
)
SELECT app,
       row_number() OVER (
           PARTITION BY app
           ORDER BY abs(change) DESC, country NULLS FIRST, city NULLS FIRST, os NULLS FIRST
       )::INT AS "position",
       * EXCLUDE (app)
FROM segments
WHERE change <> 0
QUALIFY "position" <= 20
