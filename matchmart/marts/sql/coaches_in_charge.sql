-- Per raw match id: each side's number of coach rows and its identified coach of least id.
SELECT
    match_id AS match_key,
    count(if(is_home, 1, NULL)) AS home_coach_rows,
    count(if(is_home, NULL, 1)) AS away_coach_rows,
    min(if(is_home, nullif(read_bigint(player_key), 0), NULL)) AS home_coach_id,
    min(if(is_home, NULL, nullif(read_bigint(player_key), 0))) AS away_coach_id
FROM listed_coaches
GROUP BY match_id
