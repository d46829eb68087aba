-- The pulled documents as rows of the raw matches table.
PIVOT (
    SELECT response_id, doc_no, field.key, field.value
    FROM pulled_documents LEFT JOIN json_each(doc) field ON true
)
ON key IN (
    match_id, country_id, country_name, league_id, league_year, match_date, match_time, match_status, match_round,
    match_hometeam_id, match_hometeam_name, team_home_badge, match_hometeam_score, match_hometeam_halftime_score,
    match_hometeam_ft_score, match_hometeam_extra_score, match_hometeam_penalty_score, match_hometeam_system,
    match_awayteam_id, match_awayteam_name, team_away_badge, match_awayteam_score, match_awayteam_halftime_score,
    match_awayteam_ft_score, match_awayteam_extra_score, match_awayteam_penalty_score, match_awayteam_system,
    match_stadium, match_referee
)
USING min(nullif(value ->> '$', ''))
