WITH fields AS (
    SELECT DISTINCT
        delivery_id,
        unnest([
            'match_status', 'match_date', 'match_time', 'match_hometeam_score', 'match_awayteam_score', 'match_referee'
        ]) AS field_name,
        match_id,
        fetched_at,
        unnest([match_status, match_date, match_time, match_hometeam_score, match_awayteam_score, match_referee])
            AS text
    FROM match_documents
    WHERE match_id <> ''
)
SELECT * EXCLUDE (text), nullif(lag(text) OVER versions, '') AS old_value, nullif(text, '') AS new_value
FROM fields
WINDOW versions AS (PARTITION BY match_id, field_name ORDER BY fetched_at, delivery_id)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
