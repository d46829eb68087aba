WITH mentions AS (
    SELECT match_id, player_id, started FROM player_appearances
    UNION ALL BY NAME
    SELECT match_id, scorer_player_id AS player_id, goal_id, is_own_goal, is_penalty_kick FROM fact_match_goalscorers
    UNION ALL BY NAME
    SELECT match_id, assist_player_id AS player_id, goal_id AS assisted_id, is_own_goal FROM fact_match_goalscorers
    UNION ALL BY NAME
    SELECT match_id, player_id, card_id, card FROM fact_match_cards
)
SELECT
    league_id,
    league_year,
    player_id,
    count(DISTINCT match_id) FILTER (started IS NOT NULL) AS appearances,
    count(DISTINCT match_id) FILTER (started) AS starts,
    count(DISTINCT goal_id) FILTER (NOT is_own_goal) AS goals,
    count(DISTINCT goal_id) FILTER (NOT is_own_goal AND is_penalty_kick) AS penalty_goals,
    count(DISTINCT goal_id) FILTER (is_own_goal) AS own_goals,
    count(DISTINCT assisted_id) FILTER (NOT is_own_goal) AS assists,
    count(DISTINCT card_id) FILTER (card = 'yellow card') AS yellow_cards,
    count(DISTINCT card_id) FILTER (card = 'red card') AS red_cards
FROM mentions JOIN match_results USING (match_id)
WHERE player_id <> 0
GROUP BY ALL
