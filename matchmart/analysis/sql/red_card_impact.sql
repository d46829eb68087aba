WITH reds AS (
    SELECT
        read_bigint(c.match_id) AS match_id,
        away_player_id IS NULL AS is_home,
        read_int(regular) AS card_minute,
        ifnull(read_int(added), 0) AS stoppage
    FROM (SELECT *, string_split(time, '+')[1] AS regular, string_split(time, '+')[2] AS added FROM raw_cards) c
    WHERE card = 'red card' AND ifnull(away_player_id, home_player_id) IS NOT NULL
),
first_reds AS (
    SELECT match_id, team_id, points, min([card_minute, stoppage]) AS clock
    FROM reds JOIN team_results USING (match_id, is_home)
    WHERE card_minute IS NOT NULL
    GROUP BY ALL
)
SELECT
    match_id,
    r.team_id,
    clock[1] AS card_minute,
    clock[2] AS stoppage,
    count(*) FILTER (g.team_id = r.team_id AND [goal_minute, g.stoppage] <= clock) AS scored_before,
    count(*) FILTER (g.team_id <> r.team_id AND [goal_minute, g.stoppage] <= clock) AS conceded_before,
    count(*) FILTER (g.team_id = r.team_id AND [goal_minute, g.stoppage] > clock) AS scored_after,
    count(*) FILTER (g.team_id <> r.team_id AND [goal_minute, g.stoppage] > clock) AS conceded_after,
    points
FROM first_reds r LEFT JOIN goal_timeline g USING (match_id)
GROUP BY match_id, r.team_id, clock, points
