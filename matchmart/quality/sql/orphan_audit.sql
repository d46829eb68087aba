WITH pointers AS (
    SELECT 'fact_match_goalscorers' AS table_name, match_id, scorer_player_id, assist_player_id
    FROM fact_match_goalscorers
    UNION ALL BY NAME
    SELECT 'fact_match_cards' AS table_name, match_id, player_id FROM fact_match_cards
    UNION ALL BY NAME
    SELECT 'fact_match_player_lineups' AS table_name, match_id, player_id FROM fact_match_player_lineups
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM (UNPIVOT pointers ON COLUMNS('_id$') INTO NAME column_name VALUE missing_id)
WHERE if(
    column_name = 'match_id',
    missing_id IN (SELECT match_id FROM fact_matches),
    missing_id IN (SELECT player_id FROM dim_players)
) IS NOT TRUE
GROUP BY ALL
