WITH pulled AS (
    SELECT
        doc ->> 'league_id' AS league_id,
        doc ->> 'league_year' AS league_year,
        nullif(doc ->> 'match_id', '') AS match_id,
        doc ->> 'match_status' AS match_status,
        true AS is_new
    FROM pulled_documents
),
candidates AS (
    SELECT *, is_new = bool_or(is_new) OVER (PARTITION BY league_id, league_year) AS stays
    FROM (
        SELECT * FROM pulled WHERE league_id <> '' AND league_year <> ''
        UNION ALL
        SELECT league_id, league_year, match_id, match_status, false FROM raw_matches
    )
)
SELECT
    league_id,
    league_year,
    bool_or(is_new) AS refreshed,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (stays) AS rows_after,
    count(DISTINCT match_id) FILTER (stays AND match_status = 'Finished') AS finished_after
FROM candidates
GROUP BY ALL
