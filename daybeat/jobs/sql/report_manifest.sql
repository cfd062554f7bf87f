WITH counts (table_name, row_count) AS (
    SELECT 'dau_by_app', count(*) FROM {{dau_by_app}}
    UNION ALL SELECT 'new_users_by_source', count(*) FROM {{new_users_by_source}}
    UNION ALL SELECT 'retention_curve', count(*) FROM {{retention_curve}}
    UNION ALL SELECT 'lifecycle_wide_feed', count(*) FROM {{lifecycle_wide_feed}}
    UNION ALL SELECT 'lifecycle_wide_message', count(*) FROM {{lifecycle_wide_message}}
    UNION ALL SELECT 'daily_actions', count(*) FROM {{daily_actions}}
    UNION ALL SELECT 'actions_per_user', count(*) FROM {{actions_per_user}}
    UNION ALL SELECT 'post_freshness_wide', count(*) FROM {{post_freshness_wide}}
    UNION ALL SELECT 'dau_wow', count(*) FROM {{dau_wow}}
    UNION ALL SELECT 'new_users_wow', count(*) FROM {{new_users_wow}}
    UNION ALL SELECT 'retention_milestones', count(*) FROM {{retention_milestones}}
    UNION ALL SELECT 'actions_wow', count(*) FROM {{actions_wow}}
    UNION ALL SELECT 'audience_digest', count(*) FROM {{audience_digest}}
    UNION ALL SELECT 'activity_digest', count(*) FROM {{activity_digest}}
    UNION ALL SELECT 'audience_chart_series', count(*) FROM {{audience_chart_series}}
    UNION ALL SELECT 'activity_chart_series', count(*) FROM {{activity_chart_series}}
)
SELECT {{report_date}} AS as_of, * FROM counts
