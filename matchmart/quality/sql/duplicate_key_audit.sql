WITH keyed AS (
    SELECT 'fact_matches' AS table_name, match_id::VARCHAR AS key_value, to_json(f) AS content FROM fact_matches f
    UNION ALL SELECT 'fact_match_goalscorers', goal_id, to_json(f) FROM fact_match_goalscorers f
    UNION ALL SELECT 'fact_match_player_lineups', player_lineup_id, to_json(f) FROM fact_match_player_lineups f
    UNION ALL SELECT 'fact_match_cards', card_id, to_json(f) FROM fact_match_cards f
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed
GROUP BY table_name, key_value
HAVING count(*) > 1 OR key_value IS NULL
