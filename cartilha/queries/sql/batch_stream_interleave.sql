SELECT * EXCLUDE (rule) FROM upserted_results WHERE rule = 'since_reload'
