WITH planned AS (
    SELECT league_id, league_year, count(DISTINCT team) AS teams, count(DISTINCT match_id) AS fixtures
    FROM (SELECT *, unnest([home_team_id, away_team_id]) AS team FROM typed_matches)
    WHERE league_id IS NOT NULL AND league_year IS NOT NULL
    GROUP BY ALL
),
counted AS (
    SELECT
        p.*,
        count(match_id) AS results,
        count(DISTINCT home_team_id || ':' || away_team_id) AS pairings
    FROM planned p LEFT JOIN match_results USING (league_id, league_year)
    GROUP BY ALL
)
SELECT *, teams * (teams - 1) - pairings AS missing_pairings, missing_pairings = 0 AND results = fixtures AS is_complete
FROM counted
