WITH marked AS (
    SELECT *, team_id IS DISTINCT FROM lag(team_id) OVER career AS is_new, row_number() OVER career AS step
    FROM player_appearances
    WINDOW career AS (PARTITION BY player_id ORDER BY match_date, match_id, team_id)
)
SELECT
    player_id,
    spell_no,
    team_id,
    min(match_date) AS first_date,
    max(match_date) AS last_date,
    count(*) AS appearances,
    count(*) FILTER (started) AS starts
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY player_id ORDER BY step) AS spell_no FROM marked)
GROUP BY ALL
