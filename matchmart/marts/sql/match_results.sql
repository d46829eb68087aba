SELECT
    match_id, match_date, league_id, league_year, home_team_id, away_team_id, home_team_score, away_team_score,
    match_round, home_team_system, away_team_system, referee
FROM typed_matches
WHERE match_status = 'Finished'
    AND match_id IS NOT NULL
    AND match_date IS NOT NULL
    AND league_id IS NOT NULL
    AND league_year IS NOT NULL
    AND home_team_id <> away_team_id
    AND home_team_score >= 0
    AND away_team_score >= 0
QUALIFY row_number() OVER (
    PARTITION BY match_id
    ORDER BY
        match_date DESC, league_id DESC, league_year DESC, home_team_id DESC, away_team_id DESC,
        home_team_score DESC, away_team_score DESC, match_round DESC NULLS LAST,
        home_team_system DESC NULLS LAST, away_team_system DESC NULLS LAST, referee DESC NULLS LAST
) = 1
