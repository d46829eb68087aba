WITH counted AS (
    SELECT
        match_id,
        league_id,
        league_year,
        home_team_score,
        away_team_score,
        count(*) FILTER (is_home) AS home_goals_listed,
        count(*) FILTER (NOT is_home) AS away_goals_listed
    FROM match_results LEFT JOIN goal_timeline USING (match_id)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN home_goals_listed = 0 AND away_goals_listed = 0 THEN 'no_goals'
        WHEN home_goals_listed > home_team_score OR away_goals_listed > away_team_score THEN 'too_many'
        ELSE 'too_few'
    END AS problem
FROM counted
WHERE home_goals_listed <> home_team_score OR away_goals_listed <> away_team_score
