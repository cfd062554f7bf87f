SELECT date,
       ifnull(nullif(concat_ws(',',
           if(grouping(app) = 0, 'app', NULL), if(grouping(source) = 0, 'source', NULL),
           if(grouping(os) = 0, 'os', NULL), if(grouping(country) = 0, 'country', NULL)
       ), ''), 'total') AS dimensions,
       app, source, os, country, count(DISTINCT user_id) AS users, count(*) AS events
FROM {{usable_events}}
GROUP BY date, CUBE (app, source, os, country)
