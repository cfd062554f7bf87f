SELECT * EXCLUDE (app) FROM {{weekly_lifecycle}} WHERE app = 'feed'
