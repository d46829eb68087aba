SELECT
    *,
    ['L', 'D', 'W'][2 + sign(goals_for - goals_against)] AS result,
    [0, 1, 3][2 + sign(goals_for - goals_against)]::BIGINT AS points
FROM (
    SELECT
        match_id,
        unnest([home_team_id, away_team_id]) AS team_id,
        unnest([away_team_id, home_team_id]) AS opponent_id,
        unnest([true, false]) AS is_home,
        match_date,
        league_id,
        league_year,
        match_round,
        unnest([home_team_score, away_team_score]) AS goals_for,
        unnest([away_team_score, home_team_score]) AS goals_against
    FROM match_results
)
