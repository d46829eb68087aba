-- The typed elements of the documents' statistics lists, with the response that brought each.
WITH texts AS (
    SELECT
        fetched_at,
        response_id,
        nullif(doc ->> 'match_id', '') AS match_text,
        nullif(element.value ->> 'type', '') AS statistic_type,
        trim(element.value ->> 'home', ' ') AS home,
        trim(element.value ->> 'away', ' ') AS away
    FROM pulled_documents, json_each(doc -> 'statistics') element
    WHERE json_type(doc -> 'statistics') = 'ARRAY' AND element.type = 'OBJECT'
),
figures AS (
    SELECT *, regexp_replace(home, '%$', '') AS home_text, regexp_replace(away, '%$', '') AS away_text FROM texts
)
SELECT
    match_text || '-' || statistic_type AS statistic_id,
    read_bigint(match_text) AS match_id,
    statistic_type,
    read_bigint(home_text) AS home_value,
    read_bigint(away_text) AS away_value,
    ifnull(home <> home_text OR away <> away_text, false) AS is_percentage,
    fetched_at,
    response_id
FROM figures
