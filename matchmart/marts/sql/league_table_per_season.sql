SELECT * EXCLUDE (is_overall) FROM league_tables WHERE NOT is_overall
