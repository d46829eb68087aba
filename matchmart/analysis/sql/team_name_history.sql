WITH daily AS (
    SELECT read_bigint(team_key) AS team_id, read_date(match_date) AS day, team_name, badge
    FROM team_sightings
    WHERE team_id IS NOT NULL AND day IS NOT NULL AND team_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team_id, day ORDER BY team_name, badge) = 1
),
changes AS (
    SELECT *
    FROM daily
    QUALIFY [team_name, badge] IS DISTINCT FROM lag([team_name, badge]) OVER (PARTITION BY team_id ORDER BY day)
)
SELECT
    team_id,
    row_number() OVER versions AS version_no,
    team_name,
    badge,
    day AS valid_from,
    lead(day) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY team_id ORDER BY day)
