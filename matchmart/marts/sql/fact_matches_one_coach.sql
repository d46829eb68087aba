SELECT
    m.* EXCLUDE (match_key),
    home_coach_id,
    away_coach_id,
    ['AW', 'D', 'HW'][2 + sign(home_team_score - away_team_score)] AS outcome
FROM typed_matches m LEFT JOIN coaches_in_charge USING (match_key)
