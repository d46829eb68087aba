WITH expected AS (
    SELECT column_name AS path, 'string' AS wanted FROM (DESCRIBE raw_matches)
    UNION ALL
    SELECT
        unnest([
            'goalscorer', 'cards',
            'lineup.home.starting_lineups', 'lineup.home.substitutes', 'lineup.home.coach',
            'lineup.away.starting_lineups', 'lineup.away.substitutes', 'lineup.away.coach'
        ]),
        'list'
),
due AS (
    SELECT response_id, fetched_at, doc_no, unnest((SELECT list(e) FROM expected e), recursive := true)
    FROM pulled_documents
),
present AS (SELECT * FROM document_leaves WHERE json_type <> 'null')
SELECT
    date_trunc('month', fetched_at)::DATE AS fetch_month,
    path,
    CASE WHEN json_type IS NULL THEN 'missing' WHEN wanted IS NULL THEN 'unexpected' ELSE 'wrong_type' END AS issue,
    count(DISTINCT (response_id, doc_no)) AS document_count,
    min(fetched_at) AS first_fetched_at
FROM due FULL JOIN present USING (response_id, fetched_at, doc_no, path)
WHERE json_type IS DISTINCT FROM wanted
GROUP BY ALL
