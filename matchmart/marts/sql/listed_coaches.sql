-- The two coach tables as one.
SELECT *, true AS is_home FROM raw_lineup_home_coach
UNION ALL
SELECT *, false FROM raw_lineup_away_coach
