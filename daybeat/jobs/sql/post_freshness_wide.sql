SELECT date::VARCHAR AS date,
       sum(if("type" = 'new', posts, 0))::BIGINT AS "new",
       sum(if("type" = 'old', posts, 0))::BIGINT AS "old"
FROM {{post_freshness}}
GROUP BY ALL
