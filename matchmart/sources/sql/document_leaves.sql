-- Every value of every document that is reached through objects alone and is not an object itself.
WITH RECURSIVE nodes AS (
    SELECT response_id, fetched_at, doc_no, []::VARCHAR[] AS keys, doc AS node FROM pulled_documents
    UNION ALL
    SELECT response_id, fetched_at, doc_no, list_append(keys, child.key), child.value
    FROM nodes, json_each(node) child
    WHERE json_type(node) = 'OBJECT'
)
SELECT
    *,
    array_to_string(keys, '.') AS path,
    CASE ifnull(json_type(node), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'list'
        ELSE 'number'
    END AS json_type
FROM nodes
WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
