WITH scored AS (
    SELECT *, scorer_player_id AS player_id, if(is_home_goal, home_team_id, away_team_id) AS team_id
    FROM fact_match_goalscorers JOIN match_results USING (match_id)
    WHERE NOT is_own_goal AND goal_id IS NOT NULL AND scorer_player_id <> 0
),
tallies AS (SELECT league_id, league_year, player_id, count(DISTINCT goal_id) AS goals FROM scored GROUP BY ALL),
main_teams AS (
    SELECT league_id, league_year, player_id, team_id
    FROM scored
    GROUP BY league_id, league_year, player_id, team_id
    QUALIFY row_number() OVER (
        PARTITION BY league_id, league_year, player_id ORDER BY count(DISTINCT goal_id) DESC, team_id
    ) = 1
)
SELECT
    league_id,
    league_year,
    player_id,
    rank() OVER (PARTITION BY league_id, league_year ORDER BY goals DESC) AS scorer_rank,
    player_name,
    team_id,
    goals
FROM tallies JOIN main_teams USING (league_id, league_year, player_id) LEFT JOIN dim_players USING (player_id)
QUALIFY scorer_rank <= 3
