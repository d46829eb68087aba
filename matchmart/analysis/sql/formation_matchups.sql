SELECT
    if(is_home, home_team_system, away_team_system) AS team_system,
    if(is_home, away_team_system, home_team_system) AS opponent_system,
    count(*) AS sides,
    count(*) FILTER (result = 'W') AS won,
    count(*) FILTER (result = 'D') AS draw,
    count(*) FILTER (result = 'L') AS lost,
    sum(goals_for)::BIGINT AS goals_for,
    sum(goals_against)::BIGINT AS goals_against,
    (3 * won + draw) / sides AS points_per_match
FROM team_results JOIN match_results USING (match_id)
WHERE home_team_system IS NOT NULL AND away_team_system IS NOT NULL
GROUP BY team_system, opponent_system
