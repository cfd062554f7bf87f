WITH days AS (
    SELECT DISTINCT ON (user_id, date) *, to_json((country, city, os, source, exp_group)) AS profile
    FROM {{usable_events}}
    ORDER BY user_id, date, time DESC, country DESC NULLS LAST, city DESC NULLS LAST,
             os DESC NULLS LAST, source DESC NULLS LAST, exp_group DESC NULLS LAST
), changes AS (
    SELECT * FROM days
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY date)
)
SELECT user_id, (row_number() OVER history)::INT AS version, country, city, os, source, exp_group,
       date AS valid_from, lead(date) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY user_id ORDER BY date)
