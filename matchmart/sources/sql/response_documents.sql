-- Each response with the list of its documents, which is null unless the response is good.
SELECT
    *,
    CASE WHEN status_code = 200 AND json_type(content) = 'ARRAY'
        THEN list_filter(json_extract(content, '$[*]'), lambda element: json_type(element) = 'OBJECT')
    END AS docs
FROM (SELECT *, if(json_valid(body), body, NULL) AS content FROM feed_responses)
