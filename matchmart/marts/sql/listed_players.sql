-- The four line-up tables as one.
SELECT *, starts_with(list, 'home') AS is_home, ends_with(list, 'eleven') AS is_starter
FROM (
    SELECT 'home eleven' AS list, * FROM raw_lineup_home_starting_lineups
    UNION ALL SELECT 'home bench', * FROM raw_lineup_home_substitutes
    UNION ALL SELECT 'away eleven', * FROM raw_lineup_away_starting_lineups
    UNION ALL SELECT 'away bench', * FROM raw_lineup_away_substitutes
)
