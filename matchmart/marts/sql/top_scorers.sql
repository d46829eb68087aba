WITH early_goals AS (
    SELECT goal_id, scorer_player_id AS player_id
    FROM fact_match_goalscorers JOIN (SELECT match_id FROM fact_matches WHERE match_round <= 14) USING (match_id)
    WHERE NOT is_own_goal
),
squads AS (SELECT player_id, player_name, team_name FROM dim_players JOIN dim_teams ON id = last_known_team_id)
SELECT player_name, team_name, count(goal_id) AS goals
FROM early_goals JOIN squads USING (player_id)
GROUP BY ALL
ORDER BY goals DESC, player_name, team_name
LIMIT 3
