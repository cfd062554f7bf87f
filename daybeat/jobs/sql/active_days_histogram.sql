WITH members AS (
    SELECT app, user_id, count(*)::INT AS active_days
    FROM {{app_days}}
    WHERE {{report_date}} - date BETWEEN 1 AND 31
    GROUP BY ALL
)
SELECT app, active_days, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY app) AS share
FROM members
GROUP BY app, active_days
