WITH ages AS (
    SELECT date - first_date AS age_days, count(DISTINCT post_id) AS posts,
           count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM {{usable_events}} JOIN {{post_births}} USING (post_id)
    GROUP BY ALL
)
SELECT *, sum(views) OVER (ORDER BY age_days) / nullif(sum(views) OVER (), 0)
              AS cumulative_view_share
FROM ages
