WITH lists AS (
    UNPIVOT (
        SELECT
            delivery_id,
            match_id,
            lineup.home.starting_lineups AS lineup_home_starting_lineups,
            lineup.home.substitutes AS lineup_home_substitutes,
            lineup.home.coach AS lineup_home_coach,
            lineup.away.starting_lineups AS lineup_away_starting_lineups,
            lineup.away.substitutes AS lineup_away_substitutes,
            lineup.away.coach AS lineup_away_coach
        FROM match_documents
    )
    ON COLUMNS('^lineup_') INTO NAME table_name VALUE people
),
elements AS (SELECT *, unnest(people) AS person, generate_subscripts(people, 1)::BIGINT AS element_no FROM lists)
SELECT
    table_name,
    delivery_id,
    element_no,
    nullif(person.player_key, '') AS player_key,
    nullif(person.lineup_player, '') AS lineup_player,
    nullif(person.lineup_number, '') AS lineup_number,
    nullif(person.lineup_position, '') AS lineup_position,
    nullif(match_id, '') AS match_id
FROM elements
