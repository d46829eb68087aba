-- The reports over raw tables made from the pulled documents, which hide the given raw tables.
WITH elements AS (
    SELECT l.path, element.value AS content, nullif(doc ->> 'match_id', '') AS match_id
    FROM document_leaves l JOIN pulled_documents USING (response_id, doc_no), json_each(node) element
    WHERE l.json_type = 'list' AND element.type = 'OBJECT'
),
raw_matches AS (SELECT * FROM pulled_matches),
children AS (
    PIVOT (
        SELECT element_no, e.path, match_id, field.key, field.value
        FROM (SELECT *, row_number() OVER () AS element_no FROM elements) e LEFT JOIN json_each(content) field ON true
    )
    ON key IN (
        'time', home_scorer, home_scorer_id, home_assist_id, away_scorer, away_scorer_id, away_assist_id, score, info,
        score_info_time, card, home_player_id, away_player_id, player_key, lineup_player, lineup_number, lineup_position
    )
    USING min(nullif(value ->> '$', ''))
),
raw_goalscorer AS (SELECT * FROM children WHERE path = 'goalscorer'),
raw_cards AS (SELECT * FROM children WHERE path = 'cards'),
raw_lineup_home_starting_lineups AS (SELECT * FROM children WHERE path = 'lineup.home.starting_lineups'),
raw_lineup_away_starting_lineups AS (SELECT * FROM children WHERE path = 'lineup.away.starting_lineups'),
raw_lineup_home_substitutes AS (SELECT * FROM children WHERE path = 'lineup.home.substitutes'),
raw_lineup_away_substitutes AS (SELECT * FROM children WHERE path = 'lineup.away.substitutes'),
raw_lineup_home_coach AS (SELECT * FROM children WHERE path = 'lineup.home.coach'),
raw_lineup_away_coach AS (SELECT * FROM children WHERE path = 'lineup.away.coach')
SELECT * FROM recomputed(analytics_to_csv)
