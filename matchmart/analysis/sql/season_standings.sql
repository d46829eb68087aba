WITH records AS (
    SELECT
        league_id,
        league_year,
        team_id,
        team_name,
        count(*) AS matches_played,
        count(*) FILTER (result = 'W') AS won,
        count(*) FILTER (result = 'D') AS draw,
        count(*) FILTER (result = 'L') AS lost,
        sum(goals_for)::BIGINT AS goals_scored,
        sum(goals_against)::BIGINT AS goals_conceded,
        sum(points)::BIGINT AS points
    FROM team_results LEFT JOIN dim_teams ON id = team_id
    GROUP BY ALL
)
SELECT
    league_id,
    league_year,
    team_id,
    row_number() OVER (
        PARTITION BY league_id, league_year
        ORDER BY [points, goals_scored - goals_conceded, goals_scored, won] DESC, team_name, team_id
    ) AS position,
    * EXCLUDE (league_id, league_year, team_id)
FROM records
