WITH sheets AS (
    SELECT
        match_id,
        team_id,
        list(player_id) AS eleven,
        lag(match_id) OVER schedule AS previous_match_id,
        lag(list(player_id)) OVER schedule AS previous_eleven
    FROM player_appearances
    WHERE started
    GROUP BY match_id, team_id, match_date
    WINDOW schedule AS (PARTITION BY team_id ORDER BY match_date, match_id)
)
SELECT
    match_id,
    team_id,
    len(eleven) AS starters,
    previous_match_id,
    if(previous_match_id IS NULL, NULL, len(list_intersect(eleven, previous_eleven))) AS kept,
    len(eleven) - kept AS brought_in,
    len(previous_eleven) - kept AS left_out
FROM sheets
