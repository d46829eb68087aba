SELECT
    delivery_id,
    match_id,
    match_status,
    received_at AS silent_since,
    lead(received_at) OVER (PARTITION BY match_id ORDER BY received_at, delivery_id) AS resumed_at
FROM (SELECT DISTINCT delivery_id, match_id, match_status, received_at FROM match_documents WHERE match_id <> '')
QUALIFY match_status SIMILAR TO 'Half Time|[0-9]+'
    AND (resumed_at <= silent_since + INTERVAL 120 MINUTE) IS NOT TRUE
