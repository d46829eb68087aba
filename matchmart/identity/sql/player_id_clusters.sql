WITH RECURSIVE
people AS (SELECT DISTINCT team_id, shirt_number, name_key, known_id FROM squad_entries),
links AS (
    SELECT DISTINCT a.known_id AS source, b.known_id AS target
    FROM people a JOIN people b USING (team_id, shirt_number, name_key)
    WHERE a.known_id <> b.known_id
),
reach AS (
    SELECT source, target FROM links
    UNION
    SELECT r.source, l.target FROM reach r JOIN links l ON l.source = r.target
)
SELECT source AS player_id, min(target) AS canonical_id, count(*) AS cluster_size FROM reach GROUP BY source
