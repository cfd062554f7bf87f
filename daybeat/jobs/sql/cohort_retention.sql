WITH cohort_days AS (
    SELECT reg_date, source, date, date - reg_date AS "day", count(*) AS active_users
    FROM {{user_days}} JOIN {{registrations}} USING (user_id)
    WHERE {{report_date}} - reg_date <= 20
    GROUP BY ALL
), with_peak AS (
    SELECT own.*, max(other.active_users) AS max_users
    FROM cohort_days own
    JOIN cohort_days other
      ON own.reg_date = other.reg_date AND own.source IS NOT DISTINCT FROM other.source
    GROUP BY ALL
)
SELECT *, round_even(active_users / max_users * 10000, 0) / 10000 AS cohort_retention
FROM with_peak
