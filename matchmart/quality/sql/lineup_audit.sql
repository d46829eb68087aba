WITH listed AS (
    SELECT
        * RENAME (is_home_lineup AS is_home),
        count(DISTINCT is_home_lineup) OVER (PARTITION BY match_id, player_id) AS sides
    FROM fact_match_player_lineups
)
SELECT
    match_id,
    team_id,
    is_home,
    count(*) FILTER (player_type = 'STARTING') AS starter_rows,
    count(DISTINCT lineup_position) FILTER (player_type = 'STARTING' AND lineup_position BETWEEN 1 AND 11)
        AS positions_filled,
    count(DISTINCT player_id) FILTER (sides = 2 AND player_id <> 0) AS shared_players
FROM team_results LEFT JOIN listed USING (match_id, is_home)
GROUP BY match_id, team_id, is_home
HAVING starter_rows <> 11 OR positions_filled <> 11 OR shared_players > 0
