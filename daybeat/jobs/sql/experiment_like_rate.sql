WITH members AS (
    SELECT date_trunc('week', date)::DATE AS "week", exp_group, user_id,
           count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM {{usable_events}}
    WHERE exp_group IS NOT NULL
    GROUP BY ALL
), arms AS (
    SELECT "week", exp_group, count(*) AS users, avg(likes / views) AS mean_rate,
           var_samp(likes / views) AS rate_variance
    FROM members
    WHERE views > 0
    GROUP BY ALL
)
SELECT arm.*,
       (arm.mean_rate - control.mean_rate)
           / nullif(sqrt(arm.rate_variance / arm.users + control.rate_variance / control.users), 0)
           AS t_statistic
FROM arms arm
LEFT JOIN arms control
  ON control."week" = arm."week" AND control.exp_group = 0 AND arm.exp_group <> 0
