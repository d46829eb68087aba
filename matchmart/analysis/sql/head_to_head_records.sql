SELECT
    team_id AS team_a,
    opponent_id AS team_b,
    count(*) AS meetings,
    count(*) FILTER (result = 'W') AS a_wins,
    count(*) FILTER (result = 'D') AS draws,
    count(*) FILTER (result = 'L') AS b_wins,
    sum(goals_for)::BIGINT AS a_goals,
    sum(goals_against)::BIGINT AS b_goals,
    last(match_id ORDER BY match_date, match_id) AS last_match_id,
    max(match_date) AS last_date,
    last(CASE result WHEN 'W' THEN team_id WHEN 'L' THEN opponent_id END ORDER BY match_date, match_id)
        AS last_winner_id
FROM team_results
WHERE team_id < opponent_id
GROUP BY team_id, opponent_id
