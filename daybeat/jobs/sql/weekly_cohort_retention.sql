WITH member_weeks AS (
    SELECT *, unnest(range(({{report_date}} - cohort_week) // 7 + 1))::INT AS week_no
    FROM {{first_events}}
    WHERE first_time::DATE <= {{report_date}}
), active AS (
    SELECT DISTINCT user_id, date_trunc('week', date)::DATE AS monday FROM {{known_events}}
)
SELECT cohort_week, source, week_no, count(*) AS cohort_users, count(monday) AS active_users,
       active_users / cohort_users AS retention
FROM member_weeks
LEFT JOIN active ON active.user_id = member_weeks.user_id AND monday = cohort_week + 7 * week_no
GROUP BY cohort_week, source, week_no
