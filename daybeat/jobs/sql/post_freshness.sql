SELECT * FROM {{post_freshness_history}} WHERE {{report_date}} - date BETWEEN 1 AND 31
