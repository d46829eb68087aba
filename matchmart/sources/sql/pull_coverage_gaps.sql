WITH attempts AS (
    SELECT *, docs IS NOT NULL AS is_good, count(docs) OVER (PARTITION BY request_id) = 0 AS is_lost
    FROM response_documents
),
days AS (
    SELECT league_id, unnest(generate_series(DATE '2022-08-05', DATE '2023-05-29', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT league_id FROM feed_responses)
),
open_days AS (
    SELECT d.league_id, day
    FROM days d LEFT JOIN attempts a ON a.league_id = d.league_id AND day BETWEEN date_from AND date_to
    GROUP BY ALL
    HAVING bool_or(is_good) IS NOT TRUE OR bool_or(is_lost)
)
SELECT league_id, min(day) AS gap_from, max(day) AS gap_to, count(*) AS day_count
FROM (SELECT *, day - row_number() OVER (PARTITION BY league_id ORDER BY day)::INTEGER AS gap FROM open_days)
GROUP BY league_id, gap
