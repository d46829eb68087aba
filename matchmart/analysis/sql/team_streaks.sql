WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY match_date DESC, match_id DESC) AS age
    FROM team_results
),
tagged AS (
    SELECT
        *,
        unnest(['winning', 'unbeaten', 'losing', 'clean_sheet']) AS kind,
        unnest([result = 'W', result <> 'L', result = 'L', goals_against = 0]) AS holds
    FROM numbered
),
runs AS (
    SELECT team_id, kind, count(*) AS length, min(age) AS age, min(match_date) AS began, max(match_date) AS ended
    FROM (SELECT *, age - row_number() OVER (PARTITION BY team_id, kind ORDER BY age) AS run FROM tagged WHERE holds)
    GROUP BY team_id, kind, run
)
SELECT
    team_id,
    kind,
    max(length) AS longest,
    arg_max(began, [length, age]) AS first_date,
    arg_max(ended, [length, age]) AS last_date,
    max(if(age = 1, length, 0)) AS current_length
FROM runs
GROUP BY ALL
