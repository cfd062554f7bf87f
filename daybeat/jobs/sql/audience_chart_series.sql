WITH weeks AS (
    SELECT 3 AS panel, * FROM {{lifecycle_wide_feed}}
    UNION ALL
    SELECT 4, * FROM {{lifecycle_wide_message}}
), points AS (
    SELECT 1 AS panel, 'line' AS kind, date AS x, app AS series,
           if(app = 'feed', 'News feed', 'Messenger') AS label, users::DOUBLE AS value
    FROM {{dau_by_app}}
    UNION ALL
    SELECT 2, 'line', reg_date, source, if(source = 'ads', 'Ads', 'Organic'), new_users
    FROM {{new_users_by_source}}
    UNION ALL
    SELECT panel, 'stacked_bar', current_week::DATE, unnest(['gone', 'new', 'retained']),
           unnest(['Gone', 'New', 'Old']), unnest([gone, "new", retained])
    FROM weeks
)
SELECT 'audience' AS report, *, min(x) OVER axis AS x_min, max(x) OVER axis AS x_max
FROM points
WINDOW axis AS (PARTITION BY panel)
