SELECT
    match_id,
    delivery_id,
    fetched_at,
    nullif(match_status, '') AS match_status,
    read_bigint(match_hometeam_score) AS home_team_score,
    read_bigint(match_awayteam_score) AS away_team_score,
    (SELECT count(DISTINCT delivery_id) FROM match_documents d WHERE d.match_id = n.match_id) AS versions
FROM newest_versions n
