WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, response_id) AS attempt
    FROM response_documents
),
answers AS (SELECT * FROM attempts WHERE docs IS NOT NULL QUALIFY attempt = min(attempt) OVER (PARTITION BY request_id))
SELECT
    request_id,
    doc_no,
    attempt,
    league_id,
    date_from,
    date_to,
    doc ->> 'match_id' AS match_id,
    doc ->> 'match_date' AS match_date,
    doc ->> 'match_status' AS match_status
FROM answers JOIN pulled_documents USING (response_id)
