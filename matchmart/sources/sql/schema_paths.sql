WITH first_document AS (
    SELECT response_id, doc_no, true AS is_first FROM pulled_documents ORDER BY fetched_at, response_id, doc_no LIMIT 1
)
SELECT
    path,
    json_type,
    count(DISTINCT (response_id, doc_no)) AS document_count,
    count(is_first) > 0 AS in_first_document,
    min(if(json_type = 'list', array_to_string(keys, '_'), NULL)) AS child_table
FROM document_leaves LEFT JOIN first_document USING (response_id, doc_no)
GROUP BY path, json_type
