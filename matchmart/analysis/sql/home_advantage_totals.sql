SELECT
    CASE
        WHEN league_id IS NULL THEN if(league_year IS NULL, 'all', 'season')
        ELSE if(league_year IS NULL, 'league', 'league_season')
    END AS grain,
    league_id,
    league_year,
    count(*) AS match_count,
    count(*) FILTER (home_team_score > away_team_score) AS home_wins,
    count(*) FILTER (home_team_score = away_team_score) AS draws,
    count(*) FILTER (home_team_score < away_team_score) AS away_wins,
    home_wins / match_count AS home_win_share,
    avg(home_team_score) AS home_goals_per_match,
    avg(away_team_score) AS away_goals_per_match
FROM match_results
GROUP BY CUBE (league_id, league_year)
HAVING count(*) > 0
