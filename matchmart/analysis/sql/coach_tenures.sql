WITH coaches AS (
    SELECT read_bigint(c.match_id) AS match_id, is_home, min(nullif(read_bigint(player_key), 0)) AS coach_id
    FROM listed_coaches c
    GROUP BY ALL
),
coached AS (
    SELECT
        *,
        coach_id IS DISTINCT FROM lag(coach_id) OVER (PARTITION BY team_id ORDER BY match_date, match_id) AS is_new
    FROM team_results JOIN coaches USING (match_id, is_home)
    WHERE coach_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY team_id ORDER BY match_date, match_id) AS tenure_no
    FROM coached
)
SELECT
    team_id,
    tenure_no,
    coach_id,
    min(match_date) AS first_date,
    max(match_date) AS last_date,
    count(*) AS matches_played,
    count(*) FILTER (result = 'W') AS won,
    sum(points)::BIGINT AS points,
    avg(points) AS points_per_match,
    lag(avg(points)) OVER (PARTITION BY team_id ORDER BY tenure_no) AS previous_points_per_match
FROM numbered
GROUP BY team_id, tenure_no, coach_id
