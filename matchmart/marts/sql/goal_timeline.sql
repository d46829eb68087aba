WITH listed AS (
    SELECT
        *,
        CASE WHEN home_scorer IS NOT NULL THEN true WHEN away_scorer IS NOT NULL THEN false END AS is_home,
        string_split(time, '+')[1] AS regular,
        string_split(time, '+')[2] AS added
    FROM raw_goalscorer
),
goals AS (
    SELECT DISTINCT
        read_bigint(l.match_id) AS match_id,
        is_home,
        read_int(regular) AS goal_minute,
        ifnull(read_int(added), 0) AS stoppage,
        score
    FROM listed l
)
SELECT
    match_id,
    count(*) OVER so_far AS goal_no,
    team_id,
    is_home,
    goal_minute,
    stoppage,
    count(if(is_home, 1, NULL)) OVER so_far AS home_goals,
    count(if(is_home, NULL, 1)) OVER so_far AS away_goals
FROM goals JOIN team_results USING (match_id, is_home)
WHERE goal_minute IS NOT NULL
WINDOW so_far AS (PARTITION BY match_id ORDER BY goal_minute, stoppage, score, NOT is_home)
