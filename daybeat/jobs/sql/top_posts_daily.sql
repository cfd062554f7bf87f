WITH post_days AS (
    SELECT date, post_id, if(date = first_date, 'new', 'old') AS "type",
           count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
           count(DISTINCT user_id) FILTER (action = 'view') AS viewers
    FROM {{usable_events}} JOIN {{post_births}} USING (post_id)
    GROUP BY ALL
)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY views DESC, post_id)::INT AS "position",
       * EXCLUDE (date), likes / views AS like_rate
FROM post_days
WHERE views > 0
QUALIFY "position" <= 10
