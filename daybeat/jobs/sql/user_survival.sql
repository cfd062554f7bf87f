WITH lives AS (
    SELECT origin.source, max(date) - min(date) AS lifetime_days, max(date) AS last_date
    FROM {{known_events}} JOIN {{first_events}} origin USING (user_id)
    GROUP BY user_id, origin.source
), steps AS (
    SELECT ages.source, ages.lifetime_days, count(*) AS at_risk,
           count(*) FILTER (
               lives.lifetime_days = ages.lifetime_days AND {{report_date}} - last_date >= 14
           ) AS gone,
           count(*) FILTER (lives.lifetime_days = ages.lifetime_days) - gone AS censored
    FROM (SELECT DISTINCT source, lifetime_days FROM lives) ages
    JOIN lives
      ON lives.source IS NOT DISTINCT FROM ages.source AND lives.lifetime_days >= ages.lifetime_days
    GROUP BY ages.source, ages.lifetime_days
)
SELECT *, product(1 - gone / at_risk) OVER (PARTITION BY source ORDER BY lifetime_days) AS survival
FROM steps
