WITH figures AS (
    SELECT 'fact_matches' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM fact_matches
    UNION ALL BY NAME
    SELECT 'fact_match_goalscorers' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM fact_match_goalscorers
    UNION ALL BY NAME
    SELECT 'fact_match_player_lineups' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM fact_match_player_lineups
    UNION ALL BY NAME
    SELECT 'fact_match_cards' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM fact_match_cards
    UNION ALL BY NAME
    SELECT 'dim_teams' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM dim_teams
    UNION ALL BY NAME
    SELECT 'dim_players' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM dim_players
    UNION ALL BY NAME
    SELECT 'dim_coaches' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM dim_coaches
)
SELECT table_name, column_name, counts[1] AS row_count, counts[2] AS filled, counts[3] AS distinct_values
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts)
