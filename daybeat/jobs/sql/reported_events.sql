SELECT * FROM {{usable_events}} WHERE {{report_date}} - date BETWEEN 1 AND 31
