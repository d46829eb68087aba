SELECT
    team_id,
    league_year,
    shirt_number,
    name_key,
    count(DISTINCT match_id) FILTER (known_id IS NULL) AS unknown_matches,
    count(DISTINCT known_id) AS candidates,
    if(candidates = 1, min(known_id), NULL) AS player_id
FROM squad_entries
GROUP BY team_id, league_year, shirt_number, name_key
HAVING unknown_matches > 0
