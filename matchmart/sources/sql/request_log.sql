SELECT
    response_id,
    fetched_at,
    status_code,
    CASE
        WHEN docs IS NOT NULL THEN 'ok'
        WHEN status_code = 200 THEN 'bad_body'
        WHEN status_code IS NOT NULL THEN 'http_error'
        ELSE 'request_error'
    END AS outcome,
    if(docs IS NULL, 'ERROR', 'INFO') AS log_level,
    len(docs) AS document_count,
    if(
        contains(request_url, '?'),
        ifnull(array_to_string(list_filter(pieces, lambda piece: NOT starts_with(piece, 'APIkey=')), '&'), ''),
        NULL
    ) AS request_params,
    regexp_replace(error_text, 'APIkey=[^&\s\v]*', 'APIkey=***', 'g') AS message
FROM (SELECT *, string_split(request_url[strpos(request_url, '?') + 1:], '&') AS pieces FROM response_documents)
