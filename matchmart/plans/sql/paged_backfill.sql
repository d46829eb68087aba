WITH windows AS (
    SELECT *
    FROM (SELECT DISTINCT league_id FROM feed_responses),
        (VALUES (DATE '2022-08-05', DATE '2022-11-11'), ('2022-11-12', '2023-05-29')) ends(window_from, window_to)
),
tried AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, response_id) AS attempt
    FROM response_documents
),
outcomes AS (
    SELECT
        request_id,
        ifnull(min(attempt) FILTER (docs IS NOT NULL), count(*)) AS attempts,
        arg_min(response_id, attempt) FILTER (docs IS NOT NULL) AS response_id,
        arg_min(len(docs), attempt) FILTER (docs IS NOT NULL) AS documents
    FROM tried
    GROUP BY ALL
),
window_pages AS (
    SELECT DISTINCT windows.*, outcomes.*
    FROM windows JOIN feed_responses USING (league_id) JOIN outcomes USING (request_id)
    WHERE greatest(date_from, window_from) <= least(date_to, window_to)
),
dated AS (
    SELECT league_id, read_date(match_date) AS match_day, NULL AS response_id FROM raw_matches
    UNION ALL
    SELECT league_id, read_date(match_date), response_id FROM pulled_matches
),
belonging AS (
    SELECT league_id, window_from, response_id, count(*) AS row_count
    FROM windows JOIN dated USING (league_id)
    WHERE match_day BETWEEN window_from AND window_to
    GROUP BY ALL
),
totals AS (
    SELECT
        league_id,
        window_from,
        window_to,
        count(request_id) AS pages,
        count(request_id) - count(response_id) AS lost_pages,
        ifnull(sum(attempts), 0)::BIGINT AS attempts,
        ifnull(sum(documents), 0)::BIGINT AS documents,
        ifnull(sum(row_count), 0)::BIGINT AS received
    FROM windows
    LEFT JOIN window_pages USING (league_id, window_from, window_to)
    LEFT JOIN belonging USING (league_id, window_from, response_id)
    GROUP BY ALL
)
SELECT
    totals.* EXCLUDE (received),
    pages > 0 AND lost_pages = 0 AS is_replaced,
    ifnull(row_count, 0) AS rows_before,
    if(is_replaced, received, rows_before) AS rows_after
FROM totals LEFT JOIN (SELECT * FROM belonging WHERE response_id IS NULL) USING (league_id, window_from)
