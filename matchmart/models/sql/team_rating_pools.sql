WITH RECURSIVE
links AS (SELECT DISTINCT league_year, team_id, opponent_id FROM team_results),
reach AS (
    SELECT league_year, team_id, team_id AS origin FROM links GROUP BY ALL HAVING team_id < min(opponent_id)
    UNION
    SELECT league_year, opponent_id, origin
    FROM reach JOIN links USING (league_year, team_id)
    WHERE origin < opponent_id
),
members AS (SELECT league_year, team_id, min(origin) AS pool_id FROM reach GROUP BY ALL),
pools AS (
    SELECT league_year, pool_id, count(DISTINCT team_id) AS pool_teams, count(DISTINCT league_id) AS pool_leagues
    FROM members JOIN team_results USING (league_year, team_id)
    GROUP BY ALL
)
SELECT league_year, team_id, pool_id, pool_teams, pool_leagues FROM members JOIN pools USING (league_year, pool_id)
