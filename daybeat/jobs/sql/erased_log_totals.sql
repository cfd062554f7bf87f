WITH children AS (
    SELECT user_id FROM {{log_rows}} WHERE age BETWEEN 1 AND 15 AND user_id IS NOT NULL
), marked AS (
    SELECT *, coalesce(user_id IN (FROM children), false) AS deleted,
           coalesce(receiver_id IN (FROM children), false) AS masked
    FROM {{log_rows}}
)
SELECT app, date,
       count(*) FILTER (deleted) AS deleted_rows,
       count(*) FILTER (masked AND NOT deleted) AS masked_rows,
       count(*) FILTER (NOT deleted) AS row_count,
       count(DISTINCT user_id) FILTER (NOT deleted) AS users,
       count(DISTINCT receiver_id) FILTER (NOT deleted AND NOT masked) AS receivers
FROM marked
GROUP BY app, date
