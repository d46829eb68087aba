WITH rounds AS (SELECT DISTINCT league_id, league_year, match_round FROM team_results),
totals AS (
    SELECT
        r.*,
        team_id,
        count(*) AS matches_played,
        count(*) FILTER (result = 'W') AS won,
        sum(goals_for)::BIGINT AS goals_scored,
        sum(goals_against)::BIGINT AS goals_conceded,
        sum(points)::BIGINT AS points
    FROM rounds r JOIN team_results t USING (league_id, league_year)
    WHERE t.match_round <= r.match_round
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY league_id, league_year, match_round
            ORDER BY [points, goals_scored - goals_conceded, goals_scored, won] DESC, team_id
        ) AS position
    FROM totals
)
SELECT
    league_id, league_year, match_round, team_id, position,
    lag(position) OVER (PARTITION BY league_id, league_year, team_id ORDER BY match_round) AS previous_position,
    matches_played, won, goals_scored, goals_conceded, points
FROM ranked
