-- Each match's newest delivered version.
SELECT *
FROM match_documents
WHERE match_id <> ''
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, delivery_id DESC) = 1
