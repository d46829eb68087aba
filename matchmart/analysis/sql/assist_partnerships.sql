WITH pairs AS (
    SELECT assist_player_id, scorer_player_id, count(DISTINCT goal_id) AS goals, count(DISTINCT match_id) AS match_count
    FROM fact_match_goalscorers
    WHERE goal_id IS NOT NULL
        AND match_id IS NOT NULL
        AND NOT is_own_goal
        AND scorer_player_id <> 0
        AND assist_player_id NOT IN (0, scorer_player_id)
    GROUP BY ALL
)
SELECT
    p.*,
    ifnull(back.goals, 0) AS goals_returned,
    rank() OVER (PARTITION BY p.scorer_player_id ORDER BY p.goals DESC) AS provider_rank
FROM pairs p
LEFT JOIN pairs back ON back.assist_player_id = p.scorer_player_id AND back.scorer_player_id = p.assist_player_id
