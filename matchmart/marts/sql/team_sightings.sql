-- Each raw match row once per side, still as text.
SELECT
    match_id,
    match_date,
    country_id,
    country_name,
    unnest([true, false]) AS is_home,
    unnest([match_hometeam_id, match_awayteam_id]) AS team_key,
    unnest([match_hometeam_name, match_awayteam_name]) AS team_name,
    unnest([team_home_badge, team_away_badge]) AS badge
FROM raw_matches
