-- Every value of the nine raw tables. Boxing in a list tells a null from a column of another table.
SELECT table_name, column_name, cell[1] AS value
FROM (
    UNPIVOT (
        SELECT 'raw_matches' AS table_name, [COLUMNS(*)] FROM raw_matches
        UNION ALL BY NAME
        SELECT 'raw_goalscorer' AS table_name, [COLUMNS(*)] FROM raw_goalscorer
        UNION ALL BY NAME
        SELECT 'raw_cards' AS table_name, [COLUMNS(*)] FROM raw_cards
        UNION ALL BY NAME
        SELECT 'raw_lineup_home_starting_lineups' AS table_name, [COLUMNS(*)] FROM raw_lineup_home_starting_lineups
        UNION ALL BY NAME
        SELECT 'raw_lineup_away_starting_lineups' AS table_name, [COLUMNS(*)] FROM raw_lineup_away_starting_lineups
        UNION ALL BY NAME
        SELECT 'raw_lineup_home_substitutes' AS table_name, [COLUMNS(*)] FROM raw_lineup_home_substitutes
        UNION ALL BY NAME
        SELECT 'raw_lineup_away_substitutes' AS table_name, [COLUMNS(*)] FROM raw_lineup_away_substitutes
        UNION ALL BY NAME
        SELECT 'raw_lineup_home_coach' AS table_name, [COLUMNS(*)] FROM raw_lineup_home_coach
        UNION ALL BY NAME
        SELECT 'raw_lineup_away_coach' AS table_name, [COLUMNS(*)] FROM raw_lineup_away_coach
    )
    ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cell
)
