WITH offered AS (
    SELECT 'matches' AS name, nullif(match_id, '') AS match_id FROM match_documents
    UNION ALL SELECT 'goalscorer', nullif(match_id, '') FROM match_documents, unnest(goalscorer)
    UNION ALL SELECT 'cards', nullif(match_id, '') FROM match_documents, unnest(cards)
    UNION ALL SELECT table_name, match_id FROM split_lineup_lists
),
held AS (SELECT table_name, value, count(*) AS held_rows FROM raw_cells WHERE column_name = 'match_id' GROUP BY ALL)
SELECT
    'raw_' || name AS table_name,
    match_id,
    ifnull(held_rows, 0) AS rows_before,
    count(*) AS rows_offered,
    ifnull(held_rows, count(*)) AS rows_after
FROM offered LEFT JOIN held ON held.table_name = 'raw_' || name AND value IS NOT DISTINCT FROM match_id
GROUP BY name, match_id, held_rows
