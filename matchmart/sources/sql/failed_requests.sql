SELECT
    request_id,
    league_id,
    date_from,
    date_to,
    count(*) OVER request AS attempts,
    l.fetched_at AS last_fetched_at,
    l.status_code AS last_status_code,
    outcome AS last_outcome,
    message AS last_error
FROM feed_responses JOIN request_log l USING (response_id)
WINDOW request AS (PARTITION BY request_id)
QUALIFY bool_and(outcome <> 'ok') OVER request
    AND row_number() OVER (PARTITION BY request_id ORDER BY l.fetched_at DESC, response_id DESC) = 1
