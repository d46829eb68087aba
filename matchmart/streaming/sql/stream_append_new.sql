SELECT f.match_id, delivery_id, f.league_id, f.match_date, f.match_hometeam_score, f.match_awayteam_score
FROM flatten_documents f JOIN match_documents d USING (delivery_id)
WHERE f.match_status = 'Finished'
    AND NOT EXISTS (SELECT 1 FROM raw_matches m WHERE m.match_id IS NOT DISTINCT FROM f.match_id)
QUALIFY row_number() OVER (PARTITION BY f.match_id ORDER BY received_at, delivery_id) = 1
