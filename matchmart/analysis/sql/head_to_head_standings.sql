WITH among_level AS (
    SELECT t.*
    FROM team_results t
    JOIN season_standings own USING (league_id, league_year, team_id)
    JOIN season_standings other
        ON (other.league_id, other.league_year, other.team_id) = (t.league_id, t.league_year, t.opponent_id)
    WHERE own.points = other.points
),
records AS (
    SELECT
        league_id,
        league_year,
        team_id,
        position AS table_position,
        s.points,
        ifnull(sum(m.points), 0)::BIGINT AS h2h_points,
        ifnull(sum(goals_for - goals_against), 0)::BIGINT AS h2h_goal_difference,
        ifnull(sum(goals_for), 0)::BIGINT AS h2h_goals
    FROM season_standings s LEFT JOIN among_level m USING (league_id, league_year, team_id)
    GROUP BY ALL
)
SELECT
    league_id, league_year, team_id,
    row_number() OVER (
        PARTITION BY league_id, league_year
        ORDER BY [points, h2h_points, h2h_goal_difference, h2h_goals] DESC, table_position
    ) AS position,
    table_position, points,
    count(*) OVER (PARTITION BY league_id, league_year, points) AS tied_teams,
    h2h_points, h2h_goal_difference, h2h_goals
FROM records
