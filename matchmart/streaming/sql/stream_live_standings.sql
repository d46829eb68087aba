SELECT * EXCLUDE (team_name, won, draw, lost) FROM merged_standings
