WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY match_id) AS size
    FROM (
        SELECT DISTINCT match_id, is_home_lineup, player_id
        FROM fact_match_player_lineups
        WHERE player_type = 'STARTING' AND player_id <> 0
    )
    QUALIFY size >= 11
)
SELECT
    a.match_id AS match_a,
    b.match_id AS match_b,
    count(*) AS shared,
    shared / (a.size + b.size - shared) AS similarity
FROM members a JOIN members b USING (is_home_lineup, player_id)
WHERE a.match_id < b.match_id
GROUP BY a.match_id, b.match_id, a.size, b.size
HAVING 100 * shared >= 85 * (a.size + b.size - shared)
