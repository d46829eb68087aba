SELECT * EXCLUDE (is_overall, league_id, league_year) FROM league_tables WHERE is_overall ORDER BY position
