WITH named AS (
    SELECT *, list_position(['like', 'view', 'message'], action) AS place,
           ['Likes', 'Views', 'Messages'][place] AS title
    FROM {{actions_wow}}
), blocks AS (
    SELECT 0 AS place, ['Activity'] AS lines
    UNION ALL
    SELECT place, [
        '',
        format('{} on {}: {} ({} per user)', title, ifnull(strftime(last_day, '%d-%m-%Y'), 'n/a'),
               ifnull(total::VARCHAR, 'n/a'), ifnull(per_user::VARCHAR, 'n/a')),
        format('{} on {}: {} ({} per user)', title, ifnull(strftime(week_ago, '%d-%m-%Y'), 'n/a'),
               ifnull(total_week_ago::VARCHAR, 'n/a'), ifnull(per_user_week_ago::VARCHAR, 'n/a')),
        'Change: ' || ifnull(change_pct || '%', 'n/a')
    ] FROM named
)
SELECT 'activity' AS report, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS text
FROM (SELECT flatten(list(lines ORDER BY place)) AS lines FROM blocks)
