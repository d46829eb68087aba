-- Each finished row of the match fact from both sides. A defeat earns null, not 0.
SELECT *, [NULL, 1, 3][2 + sign(scored - conceded)] AS earned
FROM (
    SELECT
        match_id,
        league_id,
        league_year,
        unnest([true, false]) AS is_home,
        unnest([home_team_id, away_team_id]) AS id,
        unnest([home_team_score, away_team_score]) AS scored,
        unnest([away_team_score, home_team_score]) AS conceded
    FROM fact_matches
    WHERE match_status = 'Finished'
)
