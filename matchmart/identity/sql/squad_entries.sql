-- The line-up rows of results that have a shirt number and a name. An unknown player's id is null.
SELECT
    t.match_id,
    team_id,
    league_year,
    read_int(lineup_number) AS shirt_number,
    lower(trim(lineup_player, ' ')) AS name_key,
    nullif(read_bigint(player_key), 0) AS known_id
FROM listed_players p JOIN team_results t ON t.match_id = read_bigint(p.match_id) AND t.is_home = p.is_home
WHERE shirt_number IS NOT NULL AND name_key <> ''
