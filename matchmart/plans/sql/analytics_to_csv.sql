-- Each field is boxed in a list, so that an empty field differs from a column of another report.
WITH records AS (
    SELECT 'query_a' AS report, position AS record_no, [COLUMNS(*)::VARCHAR] FROM league_table
    UNION ALL BY NAME
    SELECT
        'query_b' AS report,
        row_number() OVER (ORDER BY r.goals DESC NULLS FIRST, r.team_name) AS record_no,
        [COLUMNS(*)::VARCHAR]
    FROM away_goals r
    UNION ALL BY NAME
    SELECT 'query_c' AS report, row_number() OVER (ORDER BY r.count DESC, r.referee) AS record_no, [COLUMNS(*)::VARCHAR]
    FROM cards_by_referee r
    UNION ALL BY NAME
    SELECT
        'query_d' AS report,
        row_number() OVER (ORDER BY r.goals DESC, r.player_name, r.team_name) AS record_no,
        [COLUMNS(*)::VARCHAR]
    FROM top_scorers r
)
SELECT report, record_no, column_name, nullif(field[1], '') AS value
FROM (UNPIVOT records ON COLUMNS(* EXCLUDE (report, record_no)) INTO NAME column_name VALUE field)
