-- The player dimension with the date of each row's version.
WITH versions AS (
    SELECT
        read_bigint(player_key) AS player_id,
        lineup_player AS player_name,
        read_int(lineup_number) AS last_known_shirt_number,
        read_bigint(team_key) AS last_known_team_id,
        max(match_date) AS last_seen
    FROM listed_players JOIN team_sightings USING (match_id, is_home)
    GROUP BY list, player_key, lineup_player, lineup_number, team_key
)
SELECT *
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY player_id
    ORDER BY
        last_seen DESC NULLS FIRST,
        player_name DESC NULLS FIRST,
        last_known_shirt_number DESC NULLS FIRST,
        last_known_team_id DESC NULLS FIRST
) = 1
