WITH courses AS (
    SELECT
        t.*,
        bool_or(if(t.is_home, home_goals < away_goals, home_goals > away_goals)) IS TRUE AS was_behind,
        bool_or(if(t.is_home, home_goals > away_goals, home_goals < away_goals)) IS TRUE AS was_ahead
    FROM team_results t LEFT JOIN goal_timeline USING (match_id)
    WHERE match_id NOT IN (SELECT match_id FROM score_reconciliation)
    GROUP BY ALL
)
SELECT
    league_id,
    league_year,
    team_id,
    count(*) AS complete_matches,
    count(*) FILTER (was_behind) AS trailed,
    count(*) FILTER (was_ahead) AS led,
    count(*) FILTER (was_behind AND result = 'W') AS comeback_wins,
    sum(if(was_behind, points, 0))::BIGINT AS points_recovered,
    sum(if(was_ahead, 3 - points, 0))::BIGINT AS points_dropped
FROM courses
GROUP BY ALL
