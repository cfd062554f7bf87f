SELECT "day", source,
       round_even(sum(round(cohort_retention * 10000)) / count(*), 0) / 10000 AS retention
FROM {{cohort_retention}}
GROUP BY ALL
