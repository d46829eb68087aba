SELECT
    date_trunc('hour', fetched_at) AS window_start,
    count(*) AS rows_received,
    count(DISTINCT delivery_id) AS deliveries,
    count(DISTINCT delivery_id) FILTER (received_at > fetched_at + INTERVAL 10 MINUTE) AS late_deliveries,
    count(DISTINCT delivery_id) FILTER (ifnull(match_id, '') = '') AS keyless_deliveries,
    count(DISTINCT nullif(match_id, '')) AS match_count
FROM match_documents
GROUP BY ALL
