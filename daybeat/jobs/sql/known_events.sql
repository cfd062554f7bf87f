SELECT * FROM {{usable_events}} WHERE date <= {{report_date}}
