SELECT "day",
       round_even(sum(round(retention * 10000)) / count(retention) / 10, 0) / 10 AS retention_pct
FROM (SELECT unnest([1, 7, 14])::BIGINT AS "day") LEFT JOIN {{retention_curve}} USING ("day")
GROUP BY ALL
