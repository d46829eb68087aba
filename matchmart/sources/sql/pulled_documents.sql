-- One row per document of a good response.
SELECT response_id, fetched_at, unnest(docs) AS doc, generate_subscripts(docs, 1)::BIGINT AS doc_no
FROM response_documents
