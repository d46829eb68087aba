SELECT team_name, sum(scored)::BIGINT AS goals
FROM finished_sides JOIN dim_teams USING (id)
WHERE NOT is_home
GROUP BY team_name
ORDER BY goals DESC NULLS FIRST, team_name
