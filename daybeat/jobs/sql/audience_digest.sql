WITH blocks AS (
    SELECT 0 AS place, ['Audience'] AS lines
    UNION ALL
    SELECT if(app = 'feed', 1, 2), [
        '',
        if(app = 'feed', 'News feed', 'Messenger'),
        format('DAU {}: {}', ifnull(strftime(last_day, '%d-%m-%Y'), 'n/a'),
               ifnull(users::VARCHAR, 'n/a')),
        format('DAU {}: {}', ifnull(strftime(week_ago, '%d-%m-%Y'), 'n/a'),
               ifnull(users_week_ago::VARCHAR, 'n/a')),
        'Change: ' || ifnull(change_pct || '%', 'n/a')
    ] FROM {{dau_wow}}
    UNION ALL
    SELECT 3, [
        '',
        'New users',
        format('From {} to {}: {}', ifnull(strftime(week_start, '%d-%m-%Y'), 'n/a'),
               ifnull(strftime(last_day, '%d-%m-%Y'), 'n/a'), new_users),
        format('From {} to {}: {}', ifnull(strftime(prev_week_start, '%d-%m-%Y'), 'n/a'),
               ifnull(strftime(week_ago, '%d-%m-%Y'), 'n/a'), new_users_prev),
        'Change: ' || ifnull(change_pct || '%', 'n/a'),
        '',
        'Retention'
    ] FROM {{new_users_wow}}
    UNION ALL
    SELECT 3 + "day", [format('Day {}: {}', "day", ifnull(retention_pct || '%', 'n/a'))]
    FROM {{retention_milestones}}
)
SELECT 'audience' AS report, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS text
FROM (SELECT flatten(list(lines ORDER BY place)) AS lines FROM blocks)
