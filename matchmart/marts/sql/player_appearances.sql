SELECT t.match_id, team_id, player_id, bool_or(player_type = 'STARTING') AS started, match_date, league_id, league_year
FROM team_results t JOIN fact_match_player_lineups l ON l.match_id = t.match_id AND is_home_lineup = is_home
WHERE player_id <> 0
GROUP BY ALL
