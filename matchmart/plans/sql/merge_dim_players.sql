WITH deliveries AS (
    SELECT DISTINCT delivery_id, fetched_at, read_date(match_date) AS day, match_hometeam_id, match_awayteam_id
    FROM match_documents
),
sightings AS (
    SELECT
        read_bigint(player_key) AS player_id,
        lineup_player AS name,
        read_int(lineup_number) AS shirt,
        if(contains(table_name, 'home'), read_bigint(match_hometeam_id), read_bigint(match_awayteam_id)) AS team,
        day
    FROM split_lineup_lists JOIN deliveries USING (delivery_id)
    WHERE NOT ends_with(table_name, 'coach') AND day IS NOT NULL AND player_id <> 0
    QUALIFY row_number() OVER (
        PARTITION BY player_id
        ORDER BY day DESC, fetched_at DESC, delivery_id DESC,
            name DESC NULLS FIRST, shirt DESC NULLS FIRST, team DESC NULLS FIRST
    ) = 1
),
compared AS (
    SELECT
        *,
        p.player_id IS NULL AND day IS NOT NULL AS is_new,
        day IS NOT NULL AND (read_date(last_seen) > day) IS NOT TRUE AS wins
    FROM dated_players p FULL JOIN sightings USING (player_id)
)
SELECT
    player_id,
    if(wins, name, c.player_name) AS player_name,
    if(wins, shirt, c.last_known_shirt_number) AS last_known_shirt_number,
    if(wins, team, c.last_known_team_id) AS last_known_team_id,
    CASE
        WHEN is_new THEN 'inserted'
        WHEN wins AND (name, shirt, team)
            IS DISTINCT FROM (c.player_name, c.last_known_shirt_number, c.last_known_team_id) THEN 'updated'
        ELSE 'kept'
    END AS merge_action
FROM compared c
