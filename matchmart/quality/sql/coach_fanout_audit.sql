SELECT
    match_id,
    count(*) AS match_rows,
    home_coach_rows,
    away_coach_rows,
    count(*) * greatest(home_coach_rows, 1) * greatest(away_coach_rows, 1) AS fact_rows,
    home_coach_id,
    away_coach_id
FROM raw_matches JOIN coaches_in_charge ON match_key = match_id
WHERE home_coach_rows > 1 OR away_coach_rows > 1
GROUP BY match_id, home_coach_rows, away_coach_rows, home_coach_id, away_coach_id
