WITH RECURSIVE
parent_cells AS (
    SELECT response_id, doc_no, array_to_string(keys, '_') AS column_name, node
    FROM document_leaves
    WHERE json_type <> 'list'
),
elements AS (
    SELECT response_id, doc_no, array_to_string(keys, '_') AS table_name, element.value AS node
    FROM document_leaves l, json_each(l.node) element
    WHERE l.json_type = 'list' AND element.type = 'OBJECT'
),
child_cells AS (
    SELECT table_name, NULL::VARCHAR AS column_name, node FROM elements
    UNION ALL
    SELECT table_name, concat_ws('_', column_name, child.key), child.value
    FROM child_cells, json_each(node) child
    WHERE json_type(node) = 'OBJECT'
),
cells AS (
    SELECT 'matches' AS table_name, column_name, node FROM parent_cells
    UNION ALL
    SELECT * FROM child_cells WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY')
    UNION ALL
    SELECT table_name, column_name, p.node
    FROM elements JOIN parent_cells p USING (response_id, doc_no)
    WHERE column_name = 'match_id'
),
sizes AS (
    SELECT 'matches' AS table_name, count(*) AS row_count FROM pulled_documents
    UNION ALL
    SELECT table_name, count(*) FROM elements GROUP BY table_name
)
SELECT table_name, column_name, row_count, count(*) AS filled, count(DISTINCT node ->> '$') AS distinct_values
FROM cells JOIN sizes USING (table_name)
WHERE (node ->> '$') <> ''
GROUP BY ALL
