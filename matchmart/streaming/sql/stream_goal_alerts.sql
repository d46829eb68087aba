WITH mentions AS (
    SELECT match_id, fetched_at, delivery_id, unnest(goalscorer) AS goal, generate_subscripts(goalscorer, 1) AS place
    FROM match_documents
    WHERE match_id <> ''
)
SELECT
    match_id,
    goal.score AS score,
    m.fetched_at AS first_seen_at,
    nullif(goal.time, '') AS time_text,
    ifnull(nullif(goal.home_scorer, ''), nullif(goal.away_scorer, '')) AS scorer_name,
    NOT bool_or(m.delivery_id = n.delivery_id) OVER (PARTITION BY match_id, goal.score) AS is_withdrawn
FROM mentions m JOIN newest_versions n USING (match_id)
WHERE goal.score <> ''
QUALIFY row_number() OVER (PARTITION BY match_id, goal.score ORDER BY m.fetched_at, m.delivery_id, place) = 1
