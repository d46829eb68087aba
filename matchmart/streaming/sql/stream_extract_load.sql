WITH elements AS (
    SELECT response_id, l.path
    FROM document_leaves l, json_each(node) element
    WHERE l.json_type = 'list' AND element.type = 'OBJECT'
)
SELECT
    response_id,
    docs IS NOT NULL AS is_good,
    ifnull(len(docs), 0) AS match_rows,
    count(*) FILTER (path = 'goalscorer') AS goal_rows,
    count(*) FILTER (path = 'cards') AS card_rows,
    count(*) FILTER (path SIMILAR TO 'lineup\.(home|away)\.(starting_lineups|substitutes)') AS player_rows,
    count(*) FILTER (path SIMILAR TO 'lineup\.(home|away)\.coach') AS coach_rows
FROM response_documents LEFT JOIN elements USING (response_id)
GROUP BY ALL
