-- The league table report over everything (is_overall) and for each league season.
WITH venues AS (
    SELECT
        grouping(league_id) = 1 AS is_overall,
        league_id,
        league_year,
        id,
        count(match_id) AS played,
        count(if(scored > conceded, 1, NULL)) AS wins,
        count(if(scored = conceded, 1, NULL)) AS draws,
        count(if(scored < conceded, 1, NULL)) AS defeats,
        sum(scored) AS scored,
        sum(conceded) AS conceded,
        sum(earned) AS earned
    FROM finished_sides
    GROUP BY GROUPING SETS ((id, is_home), (id, is_home, league_id, league_year))
),
records AS (
    SELECT
        is_overall,
        league_id,
        league_year,
        id,
        team_name,
        sum(played)::BIGINT AS matches_played,
        sum(wins)::BIGINT AS won,
        sum(draws)::BIGINT AS draw,
        sum(defeats)::BIGINT AS lost,
        if(count(scored) = 2, sum(scored), NULL)::BIGINT AS goals_scored,
        if(count(conceded) = 2, sum(conceded), NULL)::BIGINT AS goals_conceded,
        if(count(earned) = 2, sum(earned), NULL)::BIGINT AS points
    FROM venues JOIN dim_teams USING (id)
    GROUP BY ALL
    HAVING count(*) = 2
)
SELECT
    is_overall,
    league_id,
    league_year,
    row_number() OVER (
        PARTITION BY is_overall, league_id, league_year
        ORDER BY
            points DESC NULLS FIRST,
            goals_scored - goals_conceded DESC NULLS FIRST,
            goals_scored DESC NULLS FIRST,
            goals_conceded,
            won DESC,
            team_name,
            id
    ) AS position,
    * EXCLUDE (is_overall, league_id, league_year, id)
FROM records
