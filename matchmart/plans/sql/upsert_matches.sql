SELECT *, 'kept' AS merge_action FROM raw_matches ANTI JOIN newest_versions USING (match_id)
UNION ALL BY NAME
SELECT
    nullif(COLUMNS(* EXCLUDE (delivery_id, fetched_at, received_at, venue, goalscorer, cards, lineup)), ''),
    if(n.match_id IN (SELECT match_id FROM raw_matches), 'updated', 'inserted') AS merge_action
FROM newest_versions n
