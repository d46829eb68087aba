SELECT
    response_id,
    doc_no,
    false AS is_corrupt,
    doc ->> 'match_id' AS match_id,
    doc ->> 'match_date' AS match_date,
    doc ->> 'match_hometeam_name' AS match_hometeam_name,
    doc ->> 'match_hometeam_score' AS match_hometeam_score,
    ifnull(json_array_length(doc, '$.goalscorer'), 0)::BIGINT AS goal_count,
    ifnull(json_array_length(doc, '$.cards'), 0)::BIGINT AS card_count,
    ifnull(json_array_length(doc, '$.lineup.home.starting_lineups'), 0)::BIGINT
        + ifnull(json_array_length(doc, '$.lineup.away.starting_lineups'), 0)::BIGINT AS starter_count
FROM pulled_documents
UNION ALL BY NAME
SELECT response_id, 0 AS doc_no, true AS is_corrupt
FROM response_documents
WHERE status_code = 200 AND body <> '' AND docs IS NULL
