WITH weeks AS (
    SELECT dates.*,
           sum(if(reg_date >= week_start, new_users, 0))::BIGINT AS new_users,
           sum(if(reg_date <= week_ago, new_users, 0))::BIGINT AS new_users_prev
    FROM {{report_dates}} dates
    LEFT JOIN {{new_users_by_source}} ON reg_date BETWEEN prev_week_start AND last_day
    GROUP BY ALL
)
SELECT *, round_even((new_users / nullif(new_users_prev, 0) - 1) * 100 * 100, 0) / 100 + 0.0
              AS change_pct
FROM weeks
