SELECT
    old.team_id AS from_team_id,
    new.team_id AS to_team_id,
    count(*) AS moves,
    count(DISTINCT new.player_id) AS players,
    count(*) FILTER (
        EXISTS (
            SELECT 1
            FROM player_team_spells s
            WHERE s.player_id = new.player_id AND s.team_id = new.team_id AND s.spell_no < new.spell_no
        )
    ) AS return_moves,
    min(new.first_date) AS first_date,
    max(new.first_date) AS last_date
FROM player_team_spells old
JOIN player_team_spells new ON new.player_id = old.player_id AND new.spell_no = old.spell_no + 1
GROUP BY old.team_id, new.team_id
