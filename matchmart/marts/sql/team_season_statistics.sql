WITH raw_matches AS (SELECT * EXCLUDE (response_id, doc_no) FROM pulled_matches),
readings AS (
    SELECT * FROM pulled_statistics
    WHERE statistic_type IS NOT NULL AND home_value IS NOT NULL AND away_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id, statistic_type
        ORDER BY fetched_at DESC, response_id DESC, home_value DESC, away_value DESC
    ) = 1
),
pairs AS (
    SELECT *, if(is_home, home_value, away_value) AS own, if(is_home, away_value, home_value) AS other
    FROM readings JOIN recomputed(team_results) USING (match_id)
)
SELECT
    league_id,
    league_year,
    team_id,
    statistic_type,
    count(*) AS match_count,
    avg(own) AS mean_for,
    avg(other) AS mean_against,
    count(*) FILTER (own > other) AS matches_ahead,
    sum(if(own > other, points, 0))::BIGINT AS points_ahead
FROM pairs
GROUP BY ALL
