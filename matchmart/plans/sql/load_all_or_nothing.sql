WITH too_long AS (
    SELECT response_id, count(*) AS found
    FROM document_leaves
    WHERE path IN (SELECT column_name FROM (DESCRIBE raw_matches)) AND length(node ->> '$') > 255
    GROUP BY response_id
)
SELECT
    response_id,
    CASE WHEN len(docs) = 0 THEN 'empty' WHEN found > 0 THEN 'rejected' ELSE 'loaded' END AS load_status,
    len(docs) AS rows_offered,
    ifnull(found, 0) AS values_too_long,
    if(found > 0, 0, len(docs)) AS rows_stored
FROM response_documents LEFT JOIN too_long USING (response_id)
WHERE docs IS NOT NULL
